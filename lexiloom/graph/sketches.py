"""Approximate statistics per relation code. Each scans edges once and shuffles only summaries."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    xxhash64,
)

from lexiloom.catalog import ENDPOINT_ID_COLUMNS
from lexiloom.execution.joins import lookup
from lexiloom.execution.snapshots import materialize
from lexiloom.functions.columns import total

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^14 registers give a standard error of 0.8%; small sets are counted almost exactly.
_SKETCH_BITS = 14


def relation_cardinalities(edges: DataFrame) -> DataFrame:
    """Estimate distinct sources, destinations and links per relation code with HyperLogLog.

    An extra row with a null code holds the grand total, computed by merging the per-code sketches.
    """
    sketch_inputs = {
        "sources": col("source_id"),
        "destinations": col("destination_id"),
        "links": xxhash64(*ENDPOINT_ID_COLUMNS),
    }
    per_code = edges.groupBy("type_code").agg(
        count("*").alias("edge_rows"),
        *[
            hll_sketch_agg(expr, _SKETCH_BITS).alias(name)
            for name, expr in sketch_inputs.items()
        ],
    )
    grand_total = per_code.agg(
        total("edge_rows").alias("edge_rows"),
        *[hll_union_agg(name).alias(name) for name in sketch_inputs],
    )
    return per_code.unionByName(grand_total, allowMissingColumns=True).select(
        "type_code",
        "edge_rows",
        *[_estimate_cardinality(name).alias(name) for name in sketch_inputs],
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    # Union the sketch with itself: an unmerged sketch's estimator depends on input order.
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))


def weight_quantiles(
    edges: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate weight percentiles per relation code, as ``(type_code, percentile, n, weight)``."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        edges.filter(isnotnull("weight"))
        .groupBy("type_code")
        .agg(
            count("*").alias("n"),
            percentile_approx("weight", fractions, int(1 / rank_error)).alias("weight"),
        )
        .withColumn("percentile", lit(list(percentiles)))
    )
    exploded = summaries.select(
        "type_code", "n", inline(arrays_zip("percentile", "weight"))
    )
    return exploded.select("type_code", "percentile", "n", "weight")


def find_hub_destinations(
    edges: DataFrame,
    min_share: float = 0.01,
    max_error: float = 0.004,
    chunk_rows: int = 1_000_000,
) -> DataFrame:
    """Find heavy hitters: destinations with at least ``min_share`` of a relation code's edge rows.

    Each task pre-aggregates rows in chunks and emits only destinations whose share of their code's
    rows in the chunk exceeds ``max_error``, so the long tail is never shuffled. As a result,
    ``estimated_rows`` undercounts by at most ``max_error`` times the code's row count. Every heavy
    hitter is reported, and no destination with a share below ``min_share - max_error`` is.
    """

    def summarise_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk)
        count_agg = [([], "count_all")]
        code_counts = table.group_by("type_code", use_threads=False).aggregate(
            count_agg
        )
        dest_counts = table.group_by(table.column_names, use_threads=False).aggregate(
            count_agg
        )
        code_totals = code_counts["count_all"].take(
            pc.index_in(dest_counts["type_code"], code_counts["type_code"])
        )
        heavy_hitters = dest_counts.filter(
            pc.greater(dest_counts["count_all"], pc.multiply(code_totals, max_error))
        )
        # Emit each code's total row count as a row with a null destination.
        summary = pa.concat_tables(
            [heavy_hitters, code_counts], promote_options="default"
        )
        return summary.select(["type_code", "destination_id", "count_all"]).to_batches()

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, row_count = [], 0
        for batch in batches:
            chunk.append(batch)
            row_count += batch.num_rows
            if row_count >= chunk_rows:
                yield from summarise_chunk(chunk)
                chunk, row_count = [], 0
        if chunk:
            yield from summarise_chunk(chunk)

    summaries = edges.select("type_code", "destination_id").mapInArrow(
        summarise_partition, "type_code bigint, destination_id bigint, count_all bigint"
    )
    counts = materialize(
        summaries.groupBy("type_code", "destination_id").agg(
            F.sum("count_all").alias("rows")
        )
    )
    code_totals = counts.filter(isnull("destination_id")).selectExpr(
        "type_code", "rows AS code_rows"
    )
    return (
        lookup(counts.dropna(subset="destination_id"), code_totals, "type_code")
        .filter(col("rows") >= col("code_rows") * (min_share - max_error))
        .selectExpr(
            "type_code", "destination_id", "code_rows", "rows AS estimated_rows"
        )
    )
