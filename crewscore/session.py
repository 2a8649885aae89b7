"""Helpers for creating and configuring a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# By default, Spark lists the files of a micro-batch with one task per file, up to 10,000 tasks.
FILE_LOOKUP_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"
}

# Performance tuning only. These settings do not affect results.
SETTINGS = {
    **FILE_LOOKUP_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every Column operation triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run generates several hundred classes. Cache them and reuse them across streaming sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Use a shuffled hash join for upserts when runtime statistics show the changes fit, to avoid sorting the target.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Running counts are never evicted by a watermark, so store their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# One stack per overridden setting: the original value, followed by the active overrides.
_conf_stacks: dict[tuple[SparkSession, str], list[str]] = {}
_conf_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for crewscore jobs. Omit ``master`` to inherit it from ``spark-submit``."""
    builder = SparkSession.builder.appName("crewscore").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block.

    Blocks in different threads may overlap. The original value is restored only when the last one exits,
    because a write that is planned under one value can fail if it runs under another.
    """
    with ExitStack() as exit_stack:
        for name, value in settings.items():
            _push_conf(spark, name, value)
            exit_stack.callback(_release, spark, name, value)
        yield


def _push_conf(spark: SparkSession, name: str, value: str) -> None:
    with _conf_lock:
        conf_stack = _conf_stacks.get((spark, name)) or [spark.conf.get(name)]
        spark.conf.set(name, value)
        _conf_stacks[spark, name] = [*conf_stack, value]


def _release(spark: SparkSession, name: str, value: str) -> None:
    with _conf_lock:
        conf_stack = _conf_stacks[spark, name]
        del conf_stack[-1 - conf_stack[::-1].index(value)]
        if len(conf_stack) == 1:
            del _conf_stacks[spark, name]
        spark.conf.set(name, conf_stack[-1])


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle.

    All jobs finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
