"""Replay stored tables as streaming sources to backfill or test a streaming job.

Rows are moved unchanged into the watched folder in a few batches, called deliveries. The job starts and
stops once per delivery, as it would under a scheduler.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from crewscore.folders import Folder
from crewscore.functions.dates import time_literal
from crewscore.session import run_in_parallel
from crewscore.sources.archives import restore_drop_folder
from crewscore.sources.storage import list_file_sizes, resolve_filesystem
from crewscore.sources.warehouse import Snapshot
from crewscore.streaming.runner import StreamJob, read_table_stream

_DROP_DIR = "drop"


@dataclass(frozen=True)
class Replay:
    """Stages deliveries in ``folder/held`` until ``run`` moves them to ``folder/arrived``."""

    folder: Folder
    deliveries: int = 3

    @classmethod
    def in_scratch(cls, spark: SparkSession, deliveries: int = 3) -> "Replay":
        return cls(Folder.scratch(spark, "replay"), deliveries)

    def shuffled(self, *key_columns: str) -> Column:
        """Assign rows to deliveries by hashing ``key_columns``, so rows with the same key arrive together."""
        return pmod(xxhash64(*key_columns), lit(self.deliveries))

    def run_by_run(self, run_times: Sequence[datetime]) -> Column:
        """Assign complete runs to deliveries in chronological order."""
        boundaries = {
            run_times[len(run_times) * i // self.deliveries]
            for i in range(1, self.deliveries)
            if run_times
        }
        return sum(
            (
                (col("run_at") >= time_literal(boundary)).cast("int")
                for boundary in boundaries
            ),
            lit(0),
        )

    def tables(
        self, tables: Mapping[str, DataFrame], delivery_expr: Column
    ) -> dict[str, DataFrame]:
        """Stage the tables and return their streams by name. ``delivery_expr`` gives each row's delivery number."""
        streams = run_in_parallel(
            self.folder.spark,
            [partial(self.table, *table, delivery_expr) for table in tables.items()],
        )
        return dict(zip(tables, streams))

    def table(self, name: str, df: DataFrame, delivery_expr: Column) -> DataFrame:
        """Stage one table and return its streaming DataFrame."""
        df.withColumn("delivery", delivery_expr).write.partitionBy("delivery").parquet(
            (self._held / name).path
        )
        return read_table_stream(
            self.folder.spark, name, (self._arrived / name).create().path
        )

    def archives(self, archives_df: DataFrame) -> str:
        """Stage stored archives as files and return the drop folder where they will arrive in name order."""
        spark = self.folder.spark
        n_partitions = self.deliveries * max(
            1, spark.sparkContext.defaultParallelism // self.deliveries
        )
        delivery_expr = floor(
            spark_partition_id() * self.deliveries / n_partitions
        ).cast("string")
        target_folder = concat(
            lit((self._held / _DROP_DIR / "delivery=").qualified().path), delivery_expr
        )
        restore_drop_folder(
            archives_df.repartitionByRange(n_partitions, "archive_name"), target_folder
        )
        return (self._arrived / _DROP_DIR).create().path

    def run(self, job: StreamJob) -> Snapshot:
        """Release the deliveries in order, draining the job after each, and return the final snapshot."""
        staged = {
            (name, partition)
            for name in self._held.names()
            for partition in (self._held / name).names()
        }
        snapshot = None
        for delivery_no in range(self.deliveries):
            to_release = [
                (name, partition)
                for name, partition in staged
                if partition == f"delivery={delivery_no}"
            ]
            for name, partition in to_release:
                self._release(self._held / name / partition, name, delivery_no)
            if to_release:
                snapshot = job.drain()
        return snapshot or job.drain()

    def _release(self, delivery_folder: Folder, name: str, delivery_no: int) -> None:
        if name != _DROP_DIR:
            delivery_folder.move_to(self._arrived / name / str(delivery_no))
            return
        source_uri = delivery_folder.qualified().path
        target_uri = (self._arrived / _DROP_DIR).qualified().path
        (fs, source_path), (_, target_path) = resolve_filesystem(
            source_uri
        ), resolve_filesystem(target_uri)
        for file_name in list_file_sizes(source_uri):
            fs.move(f"{source_path}/{file_name}", f"{target_path}/{file_name}")

    @property
    def _held(self) -> Folder:
        return self.folder / "held"

    @property
    def _arrived(self) -> Folder:
        return self.folder / "arrived"
