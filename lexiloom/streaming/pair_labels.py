"""Incrementally update each word pair's relation labels from a stream of edges."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lexiloom.catalog import PAIR_COLUMNS, RELIABLE_WEIGHT
from lexiloom.execution.folders import join_path
from lexiloom.execution.session import OFF_HEAP_STATE, default_settings
from lexiloom.execution.snapshots import materialize
from lexiloom.functions.columns import null_as_false
from lexiloom.operators.triples import (
    Graph,
    filter_edges_by_type,
    resolve_endpoints,
    resolve_relation_names,
    word_nodes,
)
from lexiloom.streaming.arrivals import for_each_batch
from lexiloom.streaming.upserts import UpsertTable

_SCHEMA = (
    "source_name string, destination_name string, relation_name string, "
    "edges bigint, max_weight double"
)


class PairLabels:
    """A table under ``output`` with the edge count, max weight and label per pair and relation.

    An edge may be redelivered at any time, so deduplication keeps every semantic edge id in state
    with no watermark. State is stored off-heap in RocksDB unless the session sets a state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        weight_threshold: float = RELIABLE_WEIGHT,
    ):
        self._output = output
        self._reliable_above = weight_threshold
        self._table = UpsertTable(
            spark, join_path(output, "labels"), _SCHEMA, _merge_edge_stats
        )

    def start(self, graph: Graph, interval: str | None = None) -> StreamingQuery:
        """Start processing the graph's streaming ``edges``, resuming from the last checkpoint."""
        words = materialize(word_nodes(graph).select("node_id", "node_name"))

        def upsert_batch(edges: DataFrame, batch_id: int) -> None:
            # A stateful batch must be computed exactly once, even when its rows are already stored.
            resolved_edges = resolve_endpoints(materialize(edges), words)
            triples = resolve_relation_names(resolved_edges, graph.relation_types)
            updates = triples.selectExpr(
                *PAIR_COLUMNS, "relation_name", "1L AS edges", "weight AS max_weight"
            )
            self._table.upsert(updates, batch_id)

        semantic_edges = filter_edges_by_type(graph.edges)
        unique_edges = _deduplicate_within_batches(semantic_edges).dropDuplicates(
            ["edge_id"]
        )
        with default_settings(words.sparkSession, OFF_HEAP_STATE):
            return for_each_batch(unique_edges, self._output, upsert_batch, interval)

    def read(self) -> DataFrame:
        """Return the current labels."""
        is_reliable = null_as_false(col("max_weight") > self._reliable_above)
        return self._table.read().withColumn("label", is_reliable.cast("int"))


def _deduplicate_within_batches(edges: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication has no map-side partial aggregation, so many redeliveries of one edge
    would otherwise all be shuffled to the same task and cause skew.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return edges.mapInArrow(deduplicate, edges.schema)


def _merge_edge_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PAIR_COLUMNS, "relation_name").agg(
        F.sum("edges").alias("edges"), F.max("max_weight").alias("max_weight")
    )
