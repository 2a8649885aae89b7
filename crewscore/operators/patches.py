"""Compact valid export rows into one patch (partial update) per record.

A column present in a file overwrites the stored value, even with null, while a missing column leaves it
unchanged. A *patch* is the net effect of all rows for a record: its values, a ``delivered`` struct that
flags which of them to apply, and the lineage of its latest row.

A row supersedes all earlier rows for the same record that have the same columns. These are deduplicated
map-side, before any shuffle, so only one *version* per column layout is collected no matter how often a
key is resent.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, expr, inline, lit, map_from_entries, struct

from crewscore.functions.maps import merge_maps
from crewscore.model.datasets import (
    DATA_COLUMNS,
    DATASETS,
    DATE_PARTS,
    EXTRAS_COLUMN,
    FACT_KEY,
    Dataset,
)
from crewscore.operators.exports import (
    LOAD_ORDER,
    ORIGIN_COLUMNS,
    RECORD_KEY,
    filter_by_dataset,
    build_lineage_columns,
)
from crewscore.operators.ranking import dedup_keep_last

DELIVERED_MASK_COLUMN = "delivered"
DATE_VERSIONS_COLUMN = "datings"

# A layout is a bitmask of the data columns that a row provides.
_COLUMN_BITS = {column: 1 << index for index, column in enumerate(DATA_COLUMNS)}
_COLUMN_NAMES_SQL = f"array({', '.join(map(repr, DATA_COLUMNS))})"


def build_patches(
    rows: DataFrame,
    columns: Sequence[str] = DATA_COLUMNS,
    load: str | None = None,
    reopenable: bool = False,
) -> DataFrame:
    """Build one patch per dataset and key, covering ``columns`` and any undeclared columns in the rows.

    If the rows span several loads, ``load`` names the column that identifies each load. Patches then include
    ``datings``, which holds only the five date columns per load and is used to derive a record's first week.
    If ``reopenable`` is set, patches list their ``sources`` so that later rows can be merged in.
    """
    payload_exprs = []
    variant_exprs = []
    extra_outputs = []
    if EXTRAS_COLUMN in rows.columns:
        payload_exprs.append(f"map_entries({EXTRAS_COLUMN}) AS extras")
        variant_exprs.append(f"map_keys({EXTRAS_COLUMN})")
        extra_outputs.append(_merge_extras())
    if reopenable:
        extra_outputs.append(_source_lineage())
    patches = _collect_versions(rows, columns, variant_exprs, payload_exprs).select(
        *FACT_KEY, *_patch_columns(tuple(columns)), *extra_outputs
    )
    if load:
        date_versions = _collect_versions(rows, DATE_PARTS, [load]).select(
            *RECORD_KEY, _date_versions(load)
        )
        patches = patches.join(date_versions, list(RECORD_KEY)).select(
            *patches.columns, DATE_VERSIONS_COLUMN
        )
    return patches


def patches_to_export_rows(patches: DataFrame) -> DataFrame:
    """Expand patches into export rows that rebuild the same patches and merge correctly with new rows.

    Every row carries the patch's values. This is safe because a later row supersedes any value it did not supply.
    """
    return patches.select(*FACT_KEY, *DATA_COLUMNS, inline("sources"))


def select_dataset_patches(patches: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the patches for ``dataset``, keeping only the data columns in its schema."""
    dataset_patches = filter_by_dataset(patches, dataset).drop(
        "dataset", *(set(DATA_COLUMNS) - set(dataset.data_columns))
    )
    return dataset_patches.withColumn(
        DELIVERED_MASK_COLUMN,
        struct(*(f"{DELIVERED_MASK_COLUMN}.{name}" for name in dataset.data_columns)),
    )


def _collect_versions(
    rows: DataFrame,
    columns: Sequence[str],
    variant_exprs: Sequence[str],
    payload_exprs: Sequence[str] = (),
) -> DataFrame:
    """Collect each record's latest row per ``columns`` layout and ``variant_exprs`` value into ``newest_first``."""
    with_layout = rows.withColumn("layout", _column_bitmask(tuple(columns)))
    with_variant = with_layout.withColumn(
        "variant", struct("layout", *map(expr, variant_exprs))
    )
    version_fields = ", ".join([*ORIGIN_COLUMNS, "layout", *columns, *payload_exprs])
    return (
        dedup_keep_last(with_variant, [*RECORD_KEY, "variant"], LOAD_ORDER)
        .groupBy(*RECORD_KEY)
        .agg(
            expr(
                f"sort_array(collect_list(struct({version_fields})), false) AS newest_first"
            ),
            expr("bit_or(layout) AS layout"),
        )
    )


def _has_column_sql(layout: str, column: str) -> str:
    return f"({layout} & {_COLUMN_BITS[column]}) != 0"


@cache
def _column_bitmask(columns: tuple[str, ...]) -> Column:
    """Return a bitmask of the ``columns`` present in both a row's source file and its dataset's schema."""
    bit_entries = ", ".join(f"'{column}', {_COLUMN_BITS[column]}" for column in columns)
    file_mask = f"aggregate(file_columns, 0, (found, name) -> found | coalesce(map({bit_entries})[name], 0))"
    dataset_masks = (
        f"'{d.name}', {sum(_COLUMN_BITS[column] for column in d.data_columns)}"
        for d in DATASETS
    )
    return expr(f"{file_mask} & map({', '.join(dataset_masks)})[dataset]")


@cache
def _patch_columns(columns: tuple[str, ...]) -> list[Column]:
    flags = struct(
        *(expr(f"{_has_column_sql('layout', name)} AS {name}") for name in columns)
    )
    return [
        *build_lineage_columns(expr("newest_first[0]")),
        *map(_latest_value, columns),
        flags.alias(DELIVERED_MASK_COLUMN),
    ]


def _latest_value(column: str) -> Column:
    return expr(
        f"""CASE WHEN {_has_column_sql("newest_first[0].layout", column)} THEN newest_first[0].{column}
            WHEN {_has_column_sql("layout", column)} THEN filter(newest_first, v -> {_has_column_sql("v.layout", column)})[0].{column}
            END AS {column}"""
    )


@cache
def _merge_extras() -> Column:
    null_map = lit(None).cast("map<string, string>")
    merged = aggregate(
        "newest_first.extras",
        null_map,
        lambda acc, entries: merge_maps(map_from_entries(entries), acc),
    )
    return merged.alias(EXTRAS_COLUMN)


def _date_versions(load: str) -> Column:
    date_fields = ", ".join(
        f"IF({_has_column_sql('v.layout', part)}, struct(v.{part} AS value), NULL) AS {part}"
        for part in DATE_PARTS
    )
    return expr(
        f"transform(reverse(newest_first), v -> struct(string(v.{load}) AS load, {date_fields})) AS {DATE_VERSIONS_COLUMN}"
    )


def _source_lineage() -> Column:
    origin_fields = ", ".join(f"v.{name} AS {name}" for name in ORIGIN_COLUMNS)
    file_columns = f"filter({_COLUMN_NAMES_SQL}, (name, place) -> bit_get(v.layout, place) = 1) AS file_columns"
    return expr(
        f"transform(newest_first, v -> struct({origin_fields}, {file_columns})) AS sources"
    )
