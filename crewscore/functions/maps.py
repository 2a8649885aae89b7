"""Merge the maps that store export columns not declared in the schema."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    map_concat,
    map_filter,
    map_keys,
)


def merge_maps(old: Column, new: Column) -> Column:
    """Merge two nullable maps. Duplicate keys take the value from ``new``, even if that value is null."""
    old_only = map_filter(old, lambda key, _: ~array_contains(map_keys(new), key))
    return coalesce(map_concat(old_only, new), new, old)
