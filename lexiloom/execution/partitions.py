"""DataFrame size estimation and partition tuning."""

import math
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from lexiloom.execution.session import default_settings
from lexiloom.functions.columns import quote_identifier

# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 128 * 1024
# Maximum input size per task, small enough to sort in memory without spilling.
_MOST_TASK_BYTES = 64 * 1024 * 1024
# Approximate ratio of row size in a task's hash table to row size in a shuffle file.
_SHUFFLE_COMPRESSION = 8
# Fixed slot size per value in a row or array. Variable-length values also add their payload size.
_SLOT_BYTES = "8L"
_ORDERED_SOURCES = ("FileSourceScanExec", "RangeExec")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on input file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def row_bytes(rows: DataFrame) -> Column:
    """Return an expression for each row's in-memory size, independent of file compression."""
    sizes = [
        _value_bytes(quote_identifier(field.name), field.dataType)
        for field in rows.schema
    ]
    return F.expr(" + ".join([_SLOT_BYTES, *sizes]))


def _value_bytes(expr: str, kind: DataType) -> str:
    """Build SQL for the byte size of ``expr``. Only variable-length types reference ``expr``."""
    if isinstance(kind, StructType):
        field_sizes = [
            _value_bytes(f"{expr}.{quote_identifier(f.name)}", f.dataType) for f in kind
        ]
        return " + ".join([_SLOT_BYTES, *field_sizes])
    if isinstance(kind, AtomicType) and not isinstance(kind, (StringType, BinaryType)):
        return _SLOT_BYTES
    payload_size = f"octet_length(CAST({expr} AS STRING))"
    if isinstance(kind, ArrayType) and expr not in (
        item_size := _value_bytes(expr, kind.elementType)
    ):
        payload_size = f"array_size({expr}) * ({item_size})"
    return f"{_SLOT_BYTES} + coalesce({payload_size}, 0)"


def has_stable_order(rows: DataFrame) -> bool:
    """Return whether row order is deterministic across task retries.

    This holds for file and range scans with no exchange. After a shuffle, or with other sources, a
    retried task receives the same rows in an unpredictable order.
    """

    def is_stable(plan) -> bool:
        node_type = plan.getClass().getSimpleName()
        children = plan.children()
        if children.isEmpty():
            return node_type in _ORDERED_SOURCES
        child_plans = map(children.apply, range(children.size()))
        return "Exchange" not in node_type and all(map(is_stable, child_plans))

    return is_stable(rows._jdf.queryExecution().executedPlan())


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(rows: DataFrame, size: int) -> int:
    """Choose a task count for ``size`` bytes that uses the available cores and caps task size."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(size / _MOST_TASK_BYTES), min(cores, size // _MIN_TASK_BYTES), 1
    )


def limit_task_size(rows: DataFrame, size: int) -> AbstractContextManager[None]:
    """Temporarily tune scan and shuffle partitioning for a workload of ``size`` bytes in memory.

    Spark sizes tasks by compressed bytes and never exceeds the configured shuffle partition count,
    so aggregation tasks would otherwise grow with the input. Explicit settings are not overridden.
    """
    if size <= _MOST_TASK_BYTES:
        return nullcontext()
    num_tasks = task_count(rows, size)
    num_shuffle_partitions = max(num_tasks, shuffle_partitions(rows))
    settings = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_shuffle_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _MOST_TASK_BYTES
        // _SHUFFLE_COMPRESSION,
    }
    return default_settings(
        rows.sparkSession, {key: str(n) for key, n in settings.items()}
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a newly read DataFrame if most cores would otherwise be idle.

    Use before expensive per-row work on unsplittable input, such as a gzip file. Large splittable
    inputs are returned unchanged, without a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(cores, estimated_bytes(rows) // _MIN_TASK_BYTES)
    if num_tasks > 1 and num_tasks >= 2 * rows.rdd.getNumPartitions():
        return rows.repartition(num_tasks)
    return rows


def rebalance(df: DataFrame) -> DataFrame:
    """Repartition rows filtered from a large table, as they may be concentrated in a few files."""
    size = estimated_bytes(df)
    return df if size <= _MOST_TASK_BYTES else df.repartition(task_count(df, size))
