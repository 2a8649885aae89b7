"""Split delimited export records into cells and cast the cells to their declared types."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from crewscore.model.datasets import FINDING, ROUTING_ORDER, Dataset

_QUOTED_CELL = '(?s)^"((?:[^"]++|"")*+)"?(.*)'


def route_dataset(
    archive_name: Column | str,
    rules: Sequence[Dataset] = ROUTING_ORDER,
    default: Dataset = FINDING,
) -> Column:
    """Infer an archive's dataset from its name, using the first matching rule."""
    name = lower(archive_name)
    matches = [
        when(name.contains(keyword), rule.name)
        for rule in rules
        for keyword in rule.archive_words
    ]
    return coalesce(*matches, lit(default.name))


def split_cells(record: Column, separator: Column) -> Column:
    """Split a record into cells. Quoting only applies from the start of a cell, and backslashes are literal."""
    cell_pattern = concat(
        separator, lit('((?:"(?:[^"]++|"")*+"?)?+[^'), separator, lit("]*+)")
    )
    cells = regexp_extract_all(concat(separator, record), cell_pattern, 1)
    return when(record.contains('"'), transform(cells, _unquote)).otherwise(
        split(record, separator)
    )


def _unquote(cell: Column) -> Column:
    unescaped = replace(regexp_extract(cell, _QUOTED_CELL, 1), lit('""'), lit('"'))
    suffix = regexp_extract(cell, _QUOTED_CELL, 2)
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)


def find_column_index(header: Column | str, name: Column | str) -> Column:
    """Return the zero-based index of the first column called ``name``, or -1 if not found."""
    return (array_position(header, name) - 1).cast("int")


def cell_text(cells: Column | str, index: Column | str) -> Column:
    """Return the raw cell at ``index``, or null if it is empty or the index is out of bounds."""
    return nullif(get(cells, index), lit(""))


def cell_integer(text: Column) -> Column:
    """Parse a cell such as ``07`` or ``7.0`` to an integer, or null if invalid."""
    return nullif(
        regexp_extract(text, r"(?U)^\s*+([0-9]{1,9})(?:\.0)?\s*+\z", 1), lit("")
    ).try_cast("int")


def resolve_key_alias(header: Column, alias: str, key: str) -> Column:
    """Rename ``alias`` to ``key`` in a header, unless ``key`` is already present."""
    renamed = transform(header, lambda name: when(name == alias, key).otherwise(name))
    return when(array_contains(header, key), header).otherwise(renamed)
