"""Read stored tables from a folder of Parquet files or from the catalog."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from crewscore.model.datasets import DATASETS, Dataset
from crewscore.model.schemas import SCHEMAS

ACTIVE_SLOT = 1


class MissingWeekError(LookupError):
    """Raised when no week is configured for scoring."""


class Tables(ABC):
    """Base class for a set of named tables. All jobs read their inputs through this interface."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table with at least its declared columns."""

    def read_all_columns(self, name: str) -> DataFrame:
        """Read a table with all stored columns, so that jobs that rewrite it do not drop any."""
        return self.read(name)

    def read_around(self, name: str, column: str, value: object) -> DataFrame:
        """Read a superset of the rows where ``column`` equals ``value``, pruning the scan where storage allows."""
        return self.read(name)

    def read_where(self, name: str, column: str, value: object) -> DataFrame:
        """Read the rows where ``column`` equals ``value``. A null value matches no rows."""
        return self.read_around(name, column, value).filter(col(column) == lit(value))

    def empty(self, schema: StructType) -> DataFrame:
        """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
        return self.spark.createDataFrame([], schema).limit(0)

    def facts(self, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
        """Union the fact tables, adding a ``dataset`` column."""
        return union_datasets(
            {dataset: self.read(dataset.table) for dataset in datasets}
        )

    def facts_of(self, week: Row) -> DataFrame:
        """Union the fact tables, filtered to a configured week."""
        return union_datasets(
            {
                dataset: self.read_where(dataset.table, "week_key", week.week_key)
                for dataset in DATASETS
            }
        )

    def roster_of(self, week: Row) -> DataFrame:
        """Read the roster for a configured week."""
        return self.read_where("weekly_roster", "week_start_date", week.week_start_date)

    def active_week(self) -> Row:
        """Collect the active week's config row. Filtering on its values instead of joining lets Spark prune scans."""
        week = self.read("week_config").filter(col("slot") == ACTIVE_SLOT).first()
        if week is None:
            raise MissingWeekError(
                f"week_config has no row with slot {ACTIVE_SLOT}: set the week to score"
            )
        return week


class ParquetTables(Tables):
    """Tables stored as ``<folder>/<name>.parquet``, each a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def read_all_columns(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


class CatalogTables(Tables):
    """Tables or views in one namespace of the session's catalog, which may be a JDBC catalog."""

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__(spark)
        self.namespace = namespace

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")


def union_datasets(dfs_by_dataset: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Union per-dataset tables by column name. Filters on ``dataset`` are constant-folded in each union branch."""
    tagged_dfs = (
        df.selectExpr(f"'{dataset.name}' AS dataset", "*")
        for dataset, df in dfs_by_dataset.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
