"""File stream readers and helpers for checkpointed micro-batch processing."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lexiloom.execution.folders import join_path, is_file
from lexiloom.execution.snapshots import temporary_snapshots
from lexiloom.sources.splits import SplitPaths, read_splits
from lexiloom.sources.tables import SCHEMAS, is_parquet_path


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` using the schema declared for ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        **_batch_limit_options(files_per_batch)
    )
    if is_file(spark, path):
        # The file stream source accepts a single file only as a glob pattern.
        parent_dir, filename = posixpath.split(path)
        path = join_path(parent_dir, f"{{{filename}}}")
    return reader.parquet(path)


def read_feature_line_stream(
    spark: SparkSession, location: SplitPaths, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(split, line)`` from train and test directories, or from a ``.parquet`` table."""
    if is_parquet_path(location):
        return read_table_stream(spark, location, "feature_lines", files_per_batch)
    options = _batch_limit_options(files_per_batch)
    return read_splits(
        location,
        lambda path: spark.readStream.options(**options).text(path).toDF("line"),
    )


def checkpointed(
    stream: DataFrame, output: str, interval: str | None = None
) -> DataStreamWriter:
    """Return a stream writer that checkpoints to and resumes from ``<output>/checkpoint``.

    The query triggers every ``interval`` (e.g. ``"1 minute"``). Without an interval, it processes
    all available data and stops.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", join_path(output, "checkpoint")
    )
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def for_each_batch(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id)`` for each micro-batch.

    The last batch may be replayed after a restart. Snapshots created by a call are deleted when it
    returns, so they do not accumulate in a long-running stream.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_snapshots():
            process_batch(batch_df, batch_id)

    writer = checkpointed(stream, output, interval).outputMode(mode)
    return writer.foreachBatch(process_batch_with_cleanup).start()


def _batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
