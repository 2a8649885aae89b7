from collections import Counter

import pytest

from crewscore.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import collect_sorted_tuples

SHARDS = make_shard_names(10)


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(SHARDS, 1009)
    assert set(Counter(lookup_table).values()) == {100, 101}
    assert build_lookup_table(SHARDS[::-1], 1009) == lookup_table


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    before = build_lookup_table(SHARDS)
    after = build_lookup_table([*SHARDS, "new"])
    assert sum(old != new != "new" for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, size", [(SHARDS, 1001), (SHARDS, 7), ([], 7), (["a", "a"], 7), ([""], 7)]
)
def test_build_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_distributes_duplicates_evenly_and_writes_rows_to_assigned_shards(
    spark, tmp_path
):
    rows = [
        *EDGE_CASE_ROWS,
        (-1, generate_text(1, 100_000)),
        *((doc_id, "one text") for doc_id in range(5000)),
    ]
    assignments = collect_sorted_tuples(
        assign_shards(documents(spark, rows), SHARDS), "doc_id", "text", "slot", "shard"
    )
    lookup_table = build_lookup_table(SHARDS)
    assert [row[:2] for row in assignments] == sort_rows(rows)
    assert all(lookup_table[slot] == shard for *_, slot, shard in assignments)
    assert all(
        420 < size < 580 for size in Counter(row[-1] for row in assignments).values()
    )

    docs_df = documents(spark, rows[::-1], partitions=5).selectExpr(
        "*", "1 AS shard", "'old' AS slot"
    )
    written_df = write_shards(docs_df, str(tmp_path / "shards"), SHARDS)
    assert sorted(written_df.columns) == sorted(docs_df.columns)
    assert (
        collect_sorted_tuples(written_df, "doc_id", "text", "slot", "shard")
        == assignments
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            write_shards(documents(spark, []), str(tmp_path / "shards"), SHARDS)
        )
        == []
    )
