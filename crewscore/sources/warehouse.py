"""Parquet tables with atomic multi-table commits.

Jobs only write new folders. A small manifest, published last, lists the folders that make up each
table, so partial writes from a failed job are invisible to readers and need no cleanup before a retry.

Tables that grow over time are partitioned by period (week or day). Reading a week scans only that
partition, and a load rewrites only the partitions it changes.
"""

import json
import re
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.types import StringType, StructType

from crewscore.folders import Folder, temporary_folder
from crewscore.functions.text import quoted
from crewscore.model.datasets import FINDING
from crewscore.operators.enrichment import with_ages
from crewscore.operators.joins import (
    CANDIDATE,
    KeyFilter,
    semi_join_keys,
    hash_salt,
    split_by_bloom_filter,
)
from crewscore.operators.upserts import add_missing_columns
from crewscore.session import configured
from crewscore.sources.tables import Tables

Transform = Callable[[DataFrame], DataFrame]

# Finding ages are time-dependent, so they are computed on read, as of the timestamp committed under this key.
AGES_AS_OF = "ages_as_of"

# Partition values are integers: 202502 for week 2025-W02, or 20250106 for a day. All other values
# share one partition, so the calendar bounds the partition count regardless of the column's contents.
_UNDATED_PARTITION = 0
_PARTITION_COLUMN = "stored_period"
_COMMITS_DIR = "commits"

# Staging partition for merge candidates. Its value never collides with a real period.
_RESERVED_PARTITION = 2**31 - 1

# One open writer per partition lets a task copy rows without buffering and sorting them by partition.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class RefreshSpec:
    """Defines how to recompute a table's derived ``columns``, including the one it is partitioned by.

    Set ``only_undated`` if ``derive`` only changes rows where that column is null, so a merge can skip the rest.
    """

    columns: Mapping[str, str]
    derive: Transform
    only_undated: bool = False

    def outdated(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows that have a stale derived column."""
        stale_df = self._with_before(stored_df).filter(
            ~struct(*self.columns).eqNullSafe(col("_before"))
        )
        return stale_df.withColumns(
            {name: col("_before")[name] for name in self.columns}
        )

    def derive_except(self, stored_df: DataFrame, skip_condition: Column) -> DataFrame:
        """Recompute the derived columns, preserving stored values in rows that match ``skip_condition``."""
        old_values = {
            name: col("_before")[name].try_cast(dtype)
            for name, dtype in self.columns.items()
        }
        new_values = {
            name: when(skip_condition, value).otherwise(col(name))
            for name, value in old_values.items()
        }
        return self._with_before(stored_df).withColumns(new_values).drop("_before")

    def _with_before(self, stored_df: DataFrame) -> DataFrame:
        return self.derive(
            add_missing_columns(stored_df, self.columns).withColumn(
                "_before", struct(*self.columns)
            )
        )


class Snapshot(Tables):
    """A view of the tables as of one commit. Tables that no job has written yet fall back to the seed."""

    def __init__(self, root: Folder, seed: Tables, version: int, manifest: dict):
        super().__init__(seed.spark)
        self.root = root
        self.seed = seed
        self.version = version
        self.progress: dict = manifest["progress"]
        self._tables: dict = manifest["tables"]

    def holds(self, name: str) -> bool:
        """Return whether a job has written the table."""
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        return self._shown(name) if self.holds(name) else self.seed.read(name)

    def read_all_columns(self, name: str) -> DataFrame:
        return (
            self._read_periods(name)
            if self.holds(name)
            else self.seed.read_all_columns(name)
        )

    def read_around(self, name: str, column: str, value: object) -> DataFrame:
        partition = _partition_for_value(value)
        if partition and self.holds(name) and self._tables[name]["by"] == column:
            return self._shown(name, [partition])
        return self.read(name)

    def location(self, name: str) -> str:
        """Return the Parquet path of an unpartitioned table created by a single write."""
        [(_, folder)] = self._tables[name]["folders"]
        return (self.root / folder).path

    def _shown(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        stored_df = self._read_periods(name, partitions)
        as_of = self.progress.get(AGES_AS_OF)
        return (
            with_ages(stored_df, datetime.fromisoformat(as_of))
            if as_of and name == FINDING.table
            else stored_df
        )

    def _read_periods(
        self, name: str, partitions: Collection[int] | None = None
    ) -> DataFrame:
        metadata = self._tables[name]
        schema = StructType.fromJson(metadata["schema"])
        folders = [
            folder
            for partition, folder in metadata["folders"]
            if partitions is None or partition in partitions
        ]
        paths = [(self.root / folder).path for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else self.empty(schema)
        )


class Transaction(Snapshot):
    """An uncommitted snapshot that reads its own writes. Different tables may be written concurrently.

    ``progress`` is committed atomically with the tables, so a job can record its progress exactly once.
    """

    def write(self, name: str, df: DataFrame, by: str | None = None) -> None:
        """Overwrite a table, partitioning it by the period of column ``by`` if given."""
        self._store(name, _repartition_by_period(df, by), by, kept=[])

    def append(self, name: str, df: DataFrame, by: str | None = None) -> None:
        """Append rows to a table."""
        self.replace_periods(name, df, by, [])

    def replace_periods(
        self, name: str, df: DataFrame, by: str | None, values: Collection[object]
    ) -> None:
        """Drop the partitions containing ``values`` and append ``df``. Other partitions are not rewritten."""
        dropped_partitions = set(map(_partition_for_value, values))
        self._store(
            name,
            _repartition_by_period(df, by),
            by,
            self._folders_outside(name, dropped_partitions),
        )

    def merge(
        self,
        name: str,
        keys: DataFrame | KeyFilter,
        merge_fn: Transform,
        by: str | None = None,
        initial: DataFrame | None = None,
        refresh: RefreshSpec | None = None,
        sparse: bool = False,
    ) -> None:
        """Apply ``merge_fn`` to the rows matching ``keys``, and optionally ``refresh`` all rows.

        ``merge_fn`` may add rows and columns. It also receives Bloom filter false positives, which it must return
        unchanged. The remaining rows of a partition with a matching or stale row are copied without a shuffle, and
        other partitions are not rewritten. The first merge starts from ``initial``, which defaults to the seed table.

        Affected partitions are scanned twice: for the rows to update and for the rows to copy. A ``sparse`` merge
        scans them once and writes the rows to update twice instead, which is cheaper when few rows match.
        """
        key_filter = KeyFilter.of(keys)

        def find_affected(stored_df: DataFrame) -> DataFrame:
            matched_df = semi_join_keys(
                split_by_bloom_filter(stored_df, key_filter)[0], key_filter.keys
            ).select(by)
            refresh_df = (
                self._read_periods(name, [_UNDATED_PARTITION])
                if refresh and refresh.only_undated
                else stored_df
            )
            return (
                matched_df.union(refresh.outdated(refresh_df).select(by))
                if refresh
                else matched_df
            )

        stored_df, kept = self._open(name, by, find_affected, initial)
        if sparse and by:
            self._merge_in_one_scan(
                name, stored_df, key_filter, merge_fn, by, refresh, kept
            )
            return
        candidates_df, unmatched_df = split_by_bloom_filter(stored_df, key_filter)
        merged_df = merge_fn(candidates_df).unionByName(
            unmatched_df, allowMissingColumns=True
        )
        self._store(name, refresh.derive(merged_df) if refresh else merged_df, by, kept)

    def refresh(self, name: str, refresh: RefreshSpec, by: str) -> None:
        """Recompute derived columns, rewriting only the partitions in which a value changes."""
        stored_df, kept = self._open(name, by, refresh.outdated)
        self._store(name, refresh.derive(stored_df), by, kept)

    def commit(self) -> None:
        manifest = json.dumps(
            {"progress": self.progress, "tables": self._tables}, indent=1
        )
        (self.root / _COMMITS_DIR).publish_text(_manifest_name(self.version), manifest)

    def _open(
        self,
        name: str,
        by: str | None,
        find_affected: Transform,
        initial: DataFrame | None = None,
    ) -> tuple[DataFrame, list]:
        """Return all rows of the affected partitions, and the folders of the unaffected ones."""
        if not self.holds(name):
            return self.read_all_columns(name) if initial is None else initial, []
        if by is None:
            return self._read_periods(name), []
        affected_df = find_affected(self._read_periods(name))
        partitions = {
            row[0]
            for row in affected_df.select(_partition_expr(affected_df, by))
            .distinct()
            .collect()
        }
        return self._read_periods(name, partitions), self._folders_outside(
            name, partitions
        )

    def _folders_outside(self, name: str, partitions: Collection[int]) -> list:
        folders = self._tables[name]["folders"] if self.holds(name) else []
        return [
            (partition, folder)
            for partition, folder in folders
            if partition not in partitions
        ]

    def _merge_in_one_scan(
        self,
        name: str,
        stored_df: DataFrame,
        key_filter: KeyFilter,
        merge_fn: Transform,
        by: str,
        refresh: RefreshSpec | None,
        kept: list,
    ) -> None:
        """Copy non-matching rows to their partitions and stage the candidates, then merge and append the latter."""
        # Copied rows must have the same schema as the merged rows.
        template_df = merge_fn(self.empty(stored_df.schema)).limit(0)
        flagged_df = key_filter.mark(
            template_df.unionByName(stored_df, allowMissingColumns=True)
        )
        # The merge may change a candidate's date, so its week must not be derived yet.
        df = (
            refresh.derive_except(flagged_df, col(CANDIDATE)) if refresh else flagged_df
        )
        partition = when(col(CANDIDATE), _RESERVED_PARTITION).otherwise(
            _partition_expr(df, by)
        )

        folder = self._new_folder(name)
        with temporary_folder(
            folder / f"{_PARTITION_COLUMN}={_RESERVED_PARTITION}"
        ) as staging_folder:
            _append_to_partitions(
                df.withColumn(_PARTITION_COLUMN, partition).drop(CANDIDATE), folder
            )
            updated_df = merge_fn(
                self.spark.read.schema(df.drop(CANDIDATE).schema).parquet(
                    staging_folder.path
                )
            )
            merged_df = refresh.derive(updated_df) if refresh else updated_df
            _append_to_partitions(
                merged_df.withColumn(_PARTITION_COLUMN, _partition_expr(merged_df, by)),
                folder,
            )
        self._record(name, folder, merged_df.schema, by, kept)

    def _store(self, name: str, df: DataFrame, by: str | None, kept: list) -> None:
        folder = self._new_folder(name)
        if by is None:
            df.write.parquet(folder.path, compression=_COMPRESSION)
        else:
            _append_to_partitions(
                df.withColumn(_PARTITION_COLUMN, _partition_expr(df, by)), folder
            )
        self._record(name, folder, df.schema, by, kept)

    def _new_folder(self, name: str) -> Folder:
        return (self.root / "tables" / name).fresh(f"v{self.version}")

    def _record(
        self, name: str, folder: Folder, schema: StructType, by: str | None, kept: list
    ) -> None:
        relative_path = folder.path.removeprefix(f"{self.root.path}/")
        if by is None:
            new_folders = [(_UNDATED_PARTITION, relative_path)]
        else:
            new_folders = [
                (int(child.partition("=")[2]), f"{relative_path}/{child}")
                for child in folder.names()
            ]
        self._tables[name] = {
            "by": by,
            "folders": kept + new_folders,
            "schema": schema.jsonValue(),
        }


class Warehouse:
    """Versioned tables under ``root``, initialized from the read-only ``seed`` tables.

    Supports one writer at a time. If two jobs update concurrently, the second commit fails.
    """

    def __init__(self, root: str, seed: Tables):
        self.spark, self.seed = seed.spark, seed
        self.root = Folder(seed.spark, str(root)).qualified()
        self._last_seen = max(
            (
                int(name.partition(".")[0])
                for name in (self.root / _COMMITS_DIR).names()
            ),
            default=0,
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: latest). It stays readable and unchanged after later commits."""
        version = self._latest() if version is None else version
        return Snapshot(self.root, self.seed, version, self._manifest(version))

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits only if the ``with`` block succeeds."""
        version = self._latest()
        txn = Transaction(self.root, self.seed, version + 1, self._manifest(version))
        with configured(self.spark, _WRITE_SETTINGS):
            yield txn
        txn.commit()

    def _latest(self) -> int:
        commits_folder = self.root / _COMMITS_DIR
        version = self._last_seen
        while (commits_folder / _manifest_name(version + 1)).exists():
            version += 1
        self._last_seen = version
        return version

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"progress": {}, "tables": {}}
        return json.loads((self.root / _COMMITS_DIR).read_text(_manifest_name(version)))


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _append_to_partitions(df: DataFrame, folder: Folder) -> None:
    df.write.partitionBy(_PARTITION_COLUMN).parquet(
        folder.path, mode="append", compression=_COMPRESSION
    )


def _repartition_by_period(df: DataFrame, by: str | None) -> DataFrame:
    """Rebalance each period into a few salted shards, avoiding both single-task writes and many small files."""
    if by is None:
        return df
    string_columns = [quoted(name) for name, dtype in df.dtypes if dtype == "string"]
    salted_df = df.withColumns(
        {
            _PARTITION_COLUMN: _partition_expr(df, by),
            "_shard": hash_salt([by, *string_columns]),
        }
    )
    return salted_df.hint("rebalance", _PARTITION_COLUMN, "_shard").drop(
        _PARTITION_COLUMN, "_shard"
    )


def _partition_expr(df: DataFrame, column: str) -> Column:
    if df.schema[column].dataType == StringType():
        period_sql = f"IF(substring({column}, 5, 2) = '-W', left({column}, 4) || substring({column}, 7, 2), NULL)"
    else:
        period_sql = f"year({column}) * 10000 + month({column}) * 100 + day({column})"
    return expr(f"coalesce(try_cast({period_sql} AS int), {_UNDATED_PARTITION})")


def _partition_for_value(value: object) -> int | None:
    """Return the partition value for a date or a well-formed week key, otherwise None."""
    if isinstance(value, date):
        return value.year * 10000 + value.month * 100 + value.day
    week_match = re.fullmatch("([0-9]{4})-W([0-9]{2})", str(value))
    return week_match and int(week_match[1] + week_match[2])
