"""Truncate a DataFrame's lineage by writing it to the cluster's shared directory.

A Parquet snapshot survives executor loss. Unlike a row-based checkpoint, it also supports column
pruning and exposes its actual size, which improves planning for downstream joins.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lexiloom.execution.folders import Scratch, join_path, exists, get_shared_dir
from lexiloom.execution.partitions import row_bytes
from lexiloom.execution.session import default_settings

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_snapshots: ContextVar[list["Snapshot"] | None] = ContextVar(
    "temporary_snapshots", default=None
)
_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


class Snapshot:
    """A DataFrame materialized to Parquet, with metrics collected during the write.

    ``frame`` reads the stored data, ``rows`` is the row count and ``metrics`` holds the value of
    each aggregate passed as a keyword argument.
    """

    def __init__(
        self, frame: DataFrame, partition_by: str | None = None, **metrics: Column
    ):
        self._spark = frame.sparkSession
        self._scratch = Scratch(self._spark, "snapshot")
        self._partition_by = partition_by
        if (tracked_snapshots := _temporary_snapshots.get()) is not None:
            tracked_snapshots.append(self)
        observation = Observation()
        metrics |= {"rows": count("*"), "bytes": F.sum(row_bytes(frame))}
        observed = frame.observe(
            observation, *[m.alias(name) for name, m in metrics.items()]
        )
        observed.write.parquet(self._scratch.path, partitionBy=partition_by)
        self.metrics = observation.get
        self.rows = self.metrics["rows"]
        self.frame = self._spark.read.schema(frame.schema).parquet(self._scratch.path)
        _size_cache[self.frame] = self.metrics["bytes"] or 0

    def partition(self, value: str) -> DataFrame:
        """Read one partition directory directly, so Spark estimates only that partition's size."""
        data_df = self.frame.drop(self._partition_by)
        partition_dir = join_path(self._scratch.path, f"{self._partition_by}={value}")
        if not exists(self._spark, partition_dir):
            return data_df.filter(lit(False))
        return self._spark.read.schema(data_df.schema).parquet(partition_dir)

    def replace(self, frame: DataFrame, **metrics: Column) -> "Snapshot":
        """Snapshot the next iteration's state, then delete this snapshot."""
        next_snapshot = Snapshot(frame, **metrics)
        self.discard()
        return next_snapshot

    def discard(self) -> None:
        """Delete the snapshot's files. Call only when ``frame`` is no longer needed."""
        self._scratch.discard()


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly snapshot a DataFrame so it can be reused without recomputation."""
    return Snapshot(frame).frame


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete a snapshot's shuffle files as soon as it is written.

    Spark otherwise keeps shuffle files until garbage collection triggers their cleanup.
    """
    with default_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        yield


def materialize_and_release(frame: DataFrame) -> DataFrame:
    """Materialize the small result of large shuffles and delete the shuffle files immediately."""
    with releasing_shuffles(frame.sparkSession):
        return materialize(frame)


def measured_bytes(frame: DataFrame) -> int:
    """Return the in-memory size in bytes. Snapshots need no scan; other tables are scanned once."""
    if frame not in _size_cache:
        _size_cache[frame] = frame.agg(F.sum(row_bytes(frame))).first()[0] or 0
    return _size_cache[frame]


@contextmanager
def checkpointed(frame: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a DataFrame, preserving its partitions and row order, and clean up on exit."""
    spark = frame.sparkSession
    get_shared_dir(spark)
    checkpoint_df = frame.checkpoint()
    try:
        yield checkpoint_df
    finally:
        if (cleaner := spark.sparkContext._jsc.sc().cleaner()).isDefined():
            cleaner.get().doCleanCheckpoint(
                checkpoint_df._jdf.queryExecution().logical().rdd().id()
            )


@contextmanager
def temporary_snapshots() -> Iterator[None]:
    """Track the snapshots created within this context and delete them on exit."""
    snapshots: list[Snapshot] = []
    token = _temporary_snapshots.set(snapshots)
    try:
        yield
    finally:
        _temporary_snapshots.reset(token)
        for snapshot in snapshots:
            snapshot.discard()
