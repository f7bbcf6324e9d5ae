"""Read text files as numbered lines. Line numbers determine which record is the latest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    xxhash64,
)

from lexiloom.execution.running import with_prefix_sum
from lexiloom.execution.snapshots import Snapshot, materialize
from lexiloom.sources.tables import NUMBERED_LINES_SCHEMA, is_parquet_path

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_BLOCK_KEY = ["file_hash", "block_start", "task"]
# At four numbers per block, this caps the broadcast at 80 MB and covers 250 TB of text in 128 MB
# blocks. Larger inputs fall back to a shuffle join.
_MAX_BROADCAST_BLOCKS = 2_000_000


def scan_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read UTF-8 text as ``(line_no, line)``, numbered from 1 across files in filename order.

    ``path`` is a file, directory or glob, or a ``.parquet`` table that already has these columns.
    Files are read in parallel blocks. A first pass counts the lines in each block, producing one
    row per block; each task then numbers its own lines, so the lines are never sorted. With
    ``numbered=False``, text input skips that pass and has no ``line_no`` column.
    """
    if is_parquet_path(path):
        return spark.read.schema(NUMBERED_LINES_SCHEMA).parquet(path)
    if not numbered:
        return spark.read.text(path).toDF("line")
    _pin_block_layout(spark)
    lines = spark.read.text(path).select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("file"),
        xxhash64("_metadata.file_path").alias("file_hash"),
        col("_metadata.file_block_start").alias("block_start"),
        spark_partition_id().alias("task"),
        monotonically_increasing_id().alias("position"),
    )
    block_aggs = F.min("position").alias("first"), count("*").alias("n")
    blocks = Snapshot(lines.groupBy("file", *_BLOCK_KEY).agg(*block_aggs))
    prefix_sums = with_prefix_sum(
        blocks.frame, "before", col("n"), ["file", "block_start"]
    )
    block_offsets = materialize(
        prefix_sums.selectExpr(*_BLOCK_KEY, "before + 1 - first AS shift")
    )
    if blocks.rows <= _MAX_BROADCAST_BLOCKS:
        block_offsets = broadcast(block_offsets)
    offset = coalesce(
        "shift", raise_error(f"{path} has changed since its lines were counted")
    )
    return lines.join(block_offsets, _BLOCK_KEY, "left").select(
        (offset + col("position")).alias("line_no"), "line"
    )


def _pin_block_layout(spark: SparkSession) -> None:
    """Pin the minimum partition count so that both passes use the same file splits.

    By default, splits depend on the number of live cores, which changes when an executor is lost.
    """
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
