"""Merge changes into keyed tables. Each function returns a new DataFrame and deletes nothing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    map_contains_key,
    map_filter,
    struct,
)
from pyspark.sql.types import StructField

from crewscore.functions.maps import merge_maps
from crewscore.functions.text import quoted
from crewscore.model.datasets import DATA_COLUMNS, EXTRAS_COLUMN, FACT_KEY
from crewscore.operators.exports import RECORD_KEY
from crewscore.operators.joins import semi_join_keys, split_by_bloom_filter
from crewscore.operators.patches import DELIVERED_MASK_COLUMN, build_patches


def add_missing_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add any columns in ``types`` that are missing from ``df`` as typed nulls."""
    existing = set(df.columns)
    missing = {
        name: expr(f"CAST(NULL AS {dtype})")
        for name, dtype in types.items()
        if name not in existing
    }
    return df.withColumns(missing) if missing else df


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and overwrite matching ones, even with nulls. Keys must be unique on both sides.

    Columns missing from ``changes``, or not flagged as ``delivered`` in a patch, keep their stored values.
    The flags are merged with OR if the target also has a mask column, as staging tables do.
    Undeclared export columns are merged by header.
    """
    schema = changes.schema
    stored_columns = target.columns
    mask_fields = (
        schema[DELIVERED_MASK_COLUMN].dataType.names
        if DELIVERED_MASK_COLUMN in schema.names
        else ()
    )
    excluded_columns = set(keys) | ({DELIVERED_MASK_COLUMN} - set(stored_columns))
    changed_columns = [name for name in schema.names if name not in excluded_columns]

    def merge_column(name: str) -> Column:
        column = quoted(name)
        if name not in changed_columns or name not in stored_columns:
            return expr(column)
        if name == EXTRAS_COLUMN:
            return merge_maps(col(f"stored.{column}"), col(f"change.{column}")).alias(
                name
            )
        if name == DELIVERED_MASK_COLUMN:
            or_template = "stored.{0}.{1} IS TRUE OR change.{0}.{1} IS TRUE AS {1}"
            return struct(
                *(expr(or_template.format(name, quoted(flag))) for flag in mask_fields)
            ).alias(name)
        should_update = (
            f"change.{DELIVERED_MASK_COLUMN}.{column}"
            if name in mask_fields
            else "_changed"
        )
        return expr(
            f"IF({should_update}, change.{column}, stored.{column}) AS {column}"
        )

    source = changes.selectExpr("*", "true AS _changed").alias("change")
    joined = target.alias("stored").join(source, list(keys), "full")
    return joined.select(
        *map(merge_column, dict.fromkeys(stored_columns + changed_columns))
    )


def promote_extra_columns(
    patches: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Promote entries of the extras map that match stored ``fields`` by name to top-level columns."""
    promoted_types = {
        field.name: field.dataType
        for field in fields
        if field.name not in patches.columns
    }
    if not promoted_types or not {EXTRAS_COLUMN, DELIVERED_MASK_COLUMN} <= set(
        patches.columns
    ):
        return patches
    extras = col(EXTRAS_COLUMN)
    flags = (
        map_contains_key(extras, name).eqNullSafe(True).alias(name)
        for name in promoted_types
    )
    return patches.withColumns(
        {
            **{
                name: extras[name].try_cast(dtype)
                for name, dtype in promoted_types.items()
            },
            DELIVERED_MASK_COLUMN: struct(f"{DELIVERED_MASK_COLUMN}.*", *flags),
            EXTRAS_COLUMN: map_filter(
                extras, lambda header, _: ~header.isin(*promoted_types)
            ),
        }
    )


def with_upsert_outcomes(
    after: DataFrame, before: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row as ``inserted``, ``updated`` or ``untouched`` by the upsert of ``changes``."""
    changed_keys = changes.select(*keys)
    updated_keys = semi_join_keys(
        split_by_bloom_filter(before, changed_keys)[0], changed_keys
    ).selectExpr(*keys, "'updated' AS outcome")
    outcomes = changed_keys.join(updated_keys, list(keys), "left").fillna(
        {"outcome": "inserted"}
    )
    candidates, unmatched = split_by_bloom_filter(after, changed_keys)
    labelled = candidates.join(outcomes, list(keys), "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return labelled.fillna({"outcome": "untouched"})


def build_change_feed(facts: DataFrame, rows: DataFrame) -> DataFrame:
    """List each value in the unioned facts that valid export rows would change, with old and new as strings."""

    def diff_column(name: str) -> Column:
        is_changed = f"patch.{DELIVERED_MASK_COLUMN}.{name} AND stored.{name} IS DISTINCT FROM patch.{name}"
        fields = f"'{name}' AS column_name, string(stored.{name}) AS old_value, string(patch.{name}) AS new_value"
        return expr(f"IF({is_changed}, struct({fields}), NULL)")

    stored = semi_join_keys(facts, rows.select(*RECORD_KEY)).alias("stored")
    joined = stored.join(build_patches(rows).alias("patch"), list(RECORD_KEY))
    return joined.select(
        *FACT_KEY, inline(array_compact(array(*map(diff_column, DATA_COLUMNS))))
    )
