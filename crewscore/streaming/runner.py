"""Write streaming micro-batches to a warehouse with exactly-once semantics."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crewscore.model.schemas import SCHEMAS
from crewscore.session import FILE_LOOKUP_SETTINGS, configured
from crewscore.sources.warehouse import Transaction, Snapshot, Warehouse

_NO_BATCH_ID = -1

_log = logging.getLogger(__name__)


def read_table_stream(
    spark: SparkSession, name: str, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder recursively, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(str(folder))


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that calls ``apply`` to write each micro-batch of ``source`` to a warehouse.

    The batch ID is committed with the tables, so a batch that Spark replays after a crash is never
    applied twice. The checkpoint is stored in the warehouse to keep it together with the tables.

    A stateful source uses ``state_partitions`` partitions, defaulting to the session's shuffle partitions.
    Unlike batch shuffle partitions, they are never coalesced, and their count is fixed on the first start.

    ``poll`` is for sources that cannot discover new input themselves. It is called whenever the job checks for input.
    """

    name: str
    warehouse: Warehouse
    source: DataFrame
    apply: Callable[[Transaction, DataFrame], None]
    output_mode: str = "append"
    state_partitions: int | None = None
    poll: Callable[[], None] | None = None

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that checks for new input at each trigger interval."""
        query = self._start(processingTime=interval)
        if self.poll:
            poll_interval = self.source.sparkSession.sql(
                f"SELECT INTERVAL '{interval}'"
            ).first()[0]
            Thread(
                target=self._keep_polling,
                args=(query, poll_interval.total_seconds()),
                daemon=True,
            ).start()
        return query

    def drain(self) -> Snapshot:
        """Process all input that has arrived since the last run, then stop and return the latest snapshot."""
        with configured(self.source.sparkSession, FILE_LOOKUP_SETTINGS):
            self._start(availableNow=True).awaitTermination()
        snapshot = self.warehouse.snapshot()
        if self.name in snapshot.progress:
            return snapshot
        # No input has arrived yet. Commit an empty batch so that the job's tables exist for readers.
        self._commit(snapshot.empty(self.source.schema), _NO_BATCH_ID)
        return self.warehouse.snapshot()

    def _keep_polling(self, query: StreamingQuery, interval_seconds: float) -> None:
        time.sleep(interval_seconds)
        while query.isActive:
            try:
                self.poll()
            except Exception:
                _log.exception(
                    "%s could not look for new input, and will try again", self.name
                )
            time.sleep(interval_seconds)

    def _start(self, **trigger_options) -> StreamingQuery:
        if self.poll:
            self.poll()
        checkpoint_path = (self.warehouse.root / "streams" / self.name).path
        writer = self.source.writeStream.foreachBatch(self._process).outputMode(
            self.output_mode
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with configured(self.source.sparkSession, shuffle_conf):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger_options)
                .start()
            )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.warehouse.snapshot().progress.get(self.name, _NO_BATCH_ID):
            # Already committed, but a stateful source saves its state only when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        try:
            self._commit(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.warehouse.update() as txn:
            self.apply(txn, batch_df)
            txn.progress[self.name] = batch_id
