"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crewscore.queries import (
    archives,
    attendance,
    audits,
    daily,
    findings,
    learning,
    loading,
    reporting,
    scoring,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    daily,
    scoring,
    reporting,
    findings,
    archives,
    loading,
    attendance,
    audits,
    streams,
    learning,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
