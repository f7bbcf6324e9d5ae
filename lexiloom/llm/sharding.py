"""Balance shard sizes using longest-processing-time scheduling (Graham, 1969).

Groups of co-located rows are sorted by size, and each is assigned to the least-loaded shard using
a min-heap. A single heap does not scale to every group in a corpus, so large inputs are first
hash-partitioned into buckets (the ``lane`` column). Each bucket packs its groups into bins by the
same rule, and the bins are then scheduled like groups. A group larger than the other bins in its
bucket gets its own bin, and so is placed first.
"""

import heapq
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, octet_length, pmod, xxhash64

from lexiloom.execution.joins import lookup
from lexiloom.execution.running import with_prefix_sum
from lexiloom.execution.snapshots import Snapshot, materialize
from lexiloom.llm.documents import pack_rows, text_or_empty, unpack_rows
from lexiloom.sources.tables import write_table

# Each heap handles about this many groups or bins per shard. A bin is at most 2 / ITEMS_PER_SHARD
# of a shard.
ITEMS_PER_SHARD = 500
ROW_OVERHEAD_BYTES = 16


def stored_bytes() -> Column:
    """Return a document's text size in UTF-8 bytes (0 if null) plus the per-row overhead."""
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    rows: DataFrame,
    shards: int,
    group_key: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add a ``shard`` from 0 to ``shards - 1``, co-locating rows with the same ``group_key``.

    By default, rows are grouped by text (null as empty) and ``size`` is ``stored_bytes``. Shard
    sizes differ by at most the largest group or one bin, whichever is greater. Duplicate rows all
    count, null sizes count as 0, and equal-sized groups are ordered by hash for determinism. With
    fewer groups than shards, or empty input, the last shards stay empty. A group or text larger
    than the average shard gets its own shard. Other columns pass through.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    # A hash collision is harmless: it only puts two groups in the same shard.
    key = xxhash64(text_or_empty() if group_key is None else group_key)
    size = coalesce((stored_bytes() if size is None else size).cast("long"), lit(0))
    row_sizes = materialize(rows.select(key.alias("doc"), size.alias("size")))
    assignments = _balance_shards(row_sizes.toDF("item", "size"), shards).toDF(
        "doc", "shard"
    )
    sharded = lookup(pack_rows(rows, key), assignments, "doc", sample=row_sizes)
    return unpack_rows(sharded, shard=col("shard").cast("int"))


def assign_slots(sharded: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Add a consecutive zero-based ``slot`` per shard, without sorting a whole shard in one task.

    The input is materialized, so drop wide columns first. Tied rows get adjacent slots.
    """
    return with_prefix_sum(
        materialize(sharded), "slot", lit(1), sort_keys, within=["shard"]
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write each shard to a Parquet partition ``shard=N``, splitting large shards across tasks."""
    return write_table(sharded.hint("rebalance", "shard"), path, partition_by="shard")


def _balance_shards(item_sizes: DataFrame, shards: int) -> DataFrame:
    """Return size-balanced ``(item, shard)`` assignments for ``(item, size)`` rows."""
    items = Snapshot(item_sizes.groupBy("item").agg(F.sum("size").alias("size")))
    items_per_bucket = ITEMS_PER_SHARD * shards
    num_buckets = math.ceil(items.rows / items_per_bucket)
    if num_buckets <= 1:
        return items.replace(
            _pack_bins(items.frame, 1, shards).selectExpr("item", "bin AS shard")
        ).frame
    packed = items.replace(
        _pack_bins(
            items.frame, num_buckets, max(shards, items_per_bucket // num_buckets)
        )
    ).frame
    bin_assignments = _balance_shards(
        packed.select(col("bin").alias("item"), "size"), shards
    )
    return lookup(packed, bin_assignments.toDF("bin", "shard"), "bin").select(
        "item", "shard"
    )


def _pack_bins(items: DataFrame, num_buckets: int, bins_per_bucket: int) -> DataFrame:
    """Assign each item, largest first, to the least-loaded bin in its hash bucket."""

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_bucket, heap = None, []
        for batch in batches:
            bin_ids = []
            for bucket, size in zip(
                batch["lane"].to_pylist(), batch["size"].to_pylist()
            ):
                if bucket != current_bucket:
                    current_bucket = bucket
                    heap = [
                        (0, bucket * bins_per_bucket + index)
                        for index in range(bins_per_bucket)
                    ]
                load, bin_id = heap[0]
                heapq.heapreplace(heap, (load + size, bin_id))
                bin_ids.append(bin_id)
            yield batch.drop_columns("lane").append_column(
                "bin", pa.array(bin_ids, pa.int64())
            )

    return (
        items.withColumn("lane", pmod(xxhash64("item"), lit(num_buckets)))
        .repartition("lane")
        .sortWithinPartitions("lane", desc("size"), "item")
        .mapInArrow(assign_bins, "item bigint, size bigint, bin bigint")
    )
