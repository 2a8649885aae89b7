"""Directory helpers for any Hadoop file system, and scratch space shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """Directory listing and small-file I/O. Not used to read or write table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def fresh(self, prefix: str) -> "Folder":
        """Return a unique child path without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex[:16]}"

    def create(self) -> "Folder":
        self._file_system().mkdirs(self._hadoop_path())
        return self

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path())

    def names(self) -> list[str]:
        """Return the sorted names of direct children, excluding Spark's hidden files."""
        fs = self._file_system()
        path = self._hadoop_path()
        entries = (
            (status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else ()
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def move_to(self, target: "Folder") -> None:
        """Move to ``target`` with a single rename, failing if it already exists."""
        fs = self._file_system()
        destination = target._hadoop_path()
        if fs.exists(destination) or not fs.rename(self._hadoop_path(), destination):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._file_system().open((self / name)._hadoop_path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_file = self.fresh("_pending")
        stream = self._file_system().create(temp_file._hadoop_path(), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Folder":
        """Create a scratch directory under the shared checkpoint root. It is deleted on application exit."""
        return (
            cls(spark, get_checkpoint_root(spark))
            .fresh(prefix)
            .create()
            ._removed_at_exit()
            .qualified()
        )

    def _removed_at_exit(self) -> "Folder":
        self._file_system().deleteOnExit(self._hadoop_path())
        return self

    def qualified(self) -> "Folder":
        """Return this directory with a fully qualified path, including the file system scheme."""
        return Folder(
            self.spark,
            self._file_system().makeQualified(self._hadoop_path()).toString(),
        )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one if it is unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = (
            Folder(spark, tempfile.mkdtemp(prefix="crewscore-"))._removed_at_exit().path
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage so that executor loss cannot change the result."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, folder: Folder, *partition_by: str) -> DataFrame:
    """Like ``checkpoint``, but write new Parquet files under ``folder`` to enable pruning and size statistics."""
    path = folder.fresh("rows").path
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new scratch directory and delete it when the ``with`` block exits."""
    folder = Folder.scratch(spark, "work")
    try:
        yield folder
    finally:
        folder._file_system().delete(folder._hadoop_path(), True)


@contextmanager
def temporary_folder(folder: Folder) -> Iterator[Folder]:
    """Create ``folder`` and delete it after the ``with`` block. Fail if it exists, to protect existing data."""
    if folder.exists():
        raise FileExistsError(f"{folder.path} exists already")
    try:
        yield folder.create()
    finally:
        folder._file_system().delete(folder._hadoop_path(), True)
