"""Deduplication, top-N selection and row numbering that never sort an entire group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    get,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from crewscore.folders import checkpoint

SortOrder = Sequence[Column | str]


def dedup_keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``, where nulls sort first."""
    return top_n_per_group(
        rows, keys, [desc_nulls_last(column) for column in order_by], 1, "_place"
    ).drop("_place")


def top_n_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: SortOrder, n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows per group, numbered from 1 in the column ``name``. ``n=0`` keeps all rows.

    Up to ``windowGroupLimitThreshold``, Spark limits each group to ``n`` rows per partition before the shuffle,
    so a plain window is safe. Above it, rows are numbered per range partition.
    """
    if (
        0
        < n
        <= int(
            rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
        )
    ):
        numbered = rows.withColumn(
            name, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        )
    else:
        numbered = add_row_numbers(rows, order_by, **{name: group_by})
    return numbered.filter(col(name) <= n) if n else numbered


def add_row_numbers(
    rows: DataFrame, order_by: SortOrder, **groupings: Sequence[str]
) -> DataFrame:
    """Add 1-based row numbers sorted by ``order_by``. Each keyword maps an output column to its grouping columns.

    All output columns share one range-partitioned sort. A row's number is its position in its partition plus
    its group's row count in preceding partitions. Range boundaries come from sampling, so the partitions are
    checkpointed to keep them stable before they are counted.
    """
    partitioned = rows.orderBy(*order_by).withColumns(
        {
            "_range": spark_partition_id(),
            "_offset": monotonically_increasing_id() % (1 << 33),
        }
    )
    numbered = partitioned = checkpoint(partitioned)
    for name, group_by in groupings.items():
        if group_by:
            numbered = _add_group_row_number(
                numbered, partitioned, struct(*group_by), name
            )
        else:
            numbered = numbered.withColumn(
                name, _partition_offset(partitioned) + col("_offset") + 1
            )
    return numbered.select(*rows.columns, *groupings)


def _partition_offset(partitioned: DataFrame) -> Column:
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), "_range"
    )


def _add_group_row_number(
    numbered: DataFrame, partitioned: DataFrame, group_key: Column, name: str
) -> DataFrame:
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = partitioned.groupBy("_range", group_key.alias("_group")).count()
    offsets = sizes.select(
        "_range",
        "_group",
        zeroifnull(F.sum("count").over(preceding_window)).alias("_start"),
    )
    local_row_number = row_number().over(
        Window.partitionBy("_range", "_group").orderBy("_offset")
    )
    joined = numbered.withColumn("_group", group_key).join(
        offsets, ["_range", "_group"]
    )
    return joined.withColumn(name, col("_start") + local_row_number).drop(
        "_group", "_start"
    )
