"""Incrementally update semantic triples from a stream of dump lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, isnotnull, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from lexiloom.catalog import ENDPOINT_ID_COLUMNS
from lexiloom.execution.folders import join_path
from lexiloom.execution.joins import lookup
from lexiloom.execution.literals import literal_table
from lexiloom.execution.snapshots import materialize
from lexiloom.execution.threads import map_concurrently
from lexiloom.operators.triples import (
    Graph,
    Selection,
    resolve_triples,
    filter_semantic_edges,
)
from lexiloom.sources.dump import (
    EDGE,
    NODE,
    RELATION_TYPE,
    as_edges,
    as_nodes,
    as_relation_types,
    parse_dump,
)
from lexiloom.sources.quarantine import ValidatedInput
from lexiloom.sources.tables import SCHEMAS
from lexiloom.streaming.arrivals import for_each_batch
from lexiloom.streaming.dump_tables import open_quarantine_table, open_record_table
from lexiloom.streaming.upserts import UpsertTable

_TRIPLE_COLUMNS = [
    "edge_id",
    "source_name",
    "relation_name",
    "destination_name",
    "weight",
]
_EDGE_SCHEMA = f"line_no bigint, {SCHEMAS['graph_edges']}"
_SCHEMA = (
    "line_no bigint, revision bigint, edge_id bigint, source_name string, relation_name string, "
    "destination_name string, weight double"
)


class DumpTriples:
    """Maintains a triples table under ``output``, with one row per resolved edge line.

    An edge may arrive before its nodes, and a later node or relation-type record may rename, add
    or delete its triple. All candidate edges are therefore stored, and each batch resolves its own
    edges plus any stored edges that reference its nodes or relation types. Other triples are not
    rewritten.

    Nodes are sorted by id and edges are indexed by both endpoint ids, so a batch reads only the id
    ranges it references. A batch containing only edges does not read any stored edges.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        vocabulary: DataFrame,
        selection: Selection = Selection(),
    ):
        self._spark = spark
        self._output = output
        self._selection = selection
        self._vocabulary = materialize(vocabulary.select("word"))
        self._relation_types = open_record_table(spark, output, RELATION_TYPE)
        self._nodes = open_record_table(spark, output, NODE, sort=True)
        path = join_path(output, "edge_ends")
        schema = f"node_id bigint, {_EDGE_SCHEMA}"
        self._edge_ends = UpsertTable(
            spark, path, schema, lambda rows: rows.distinct(), sorted_by="node_id"
        )
        self._quarantine = open_quarantine_table(spark, output)
        self._triples = UpsertTable(
            spark, join_path(output, "triples"), _SCHEMA, _get_latest_revisions
        )

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start processing a ``(line_no, line)`` stream, resuming from the last checkpoint."""
        return for_each_batch(lines, self._output, self.apply_batch, interval)

    def apply_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Upsert a batch's records and recompute the affected triples."""
        records = ValidatedInput(parse_dump(lines), partition_by="kind")
        types = as_relation_types(records.accepted(RELATION_TYPE))
        nodes = as_nodes(records.accepted(NODE))
        edges = filter_semantic_edges(as_edges(records.accepted(EDGE)), self._selection)
        updates = {
            self._relation_types: types,
            self._nodes: nodes,
            self._edge_ends: edges.withColumn(
                "node_id", explode(array(*ENDPOINT_ID_COLUMNS))
            ),
            self._quarantine: records.set_aside(),
        }
        map_concurrently(
            self._spark, lambda table: table.upsert(updates[table], batch_id), updates
        )

        stale_edges = self._touched(nodes, types, batch_id - 1)
        affected_edges = edges.unionByName(stale_edges)
        endpoint_ids = affected_edges.select(
            explode(array(*ENDPOINT_ID_COLUMNS)).alias("node_id")
        ).distinct()
        graph = Graph(
            nodes=self._nodes.read(batch_id, ids=endpoint_ids),
            edges=affected_edges,
            relation_types=self._relation_types.read(batch_id),
            vocabulary=self._vocabulary,
        )
        # Tombstone each stale edge (null names). If it resolves, the higher revision replaces that.
        tombstones = stale_edges.select("line_no", lit(2 * batch_id).alias("revision"))
        triples = resolve_triples(graph, self._selection).select(
            "line_no", lit(2 * batch_id + 1).alias("revision"), *_TRIPLE_COLUMNS
        )
        self._triples.upsert(
            triples.unionByName(tombstones, allowMissingColumns=True), batch_id
        )

    def read(self) -> DataFrame:
        """Return the current triples."""
        return self._triples.read().filter(isnotnull("relation_name")).drop("revision")

    def _touched(
        self, nodes: DataFrame, types: DataFrame, max_batch_id: int
    ) -> DataFrame:
        """Find stored edges that reference these nodes or relation types, in at most one scan."""
        node_ids = nodes.select("node_id")
        if max_batch_id < 0 or (nodes.isEmpty() and types.isEmpty()):
            return literal_table(self._spark, [], _EDGE_SCHEMA)
        if types.isEmpty():
            edges = self._edge_ends.unmerged(max_batch_id, node_ids)
        else:
            edges = self._edge_ends.unmerged(max_batch_id)
            for keys, flag in (
                (node_ids, "by_node"),
                (types.select("type_code"), "by_type"),
            ):
                edges = lookup(
                    edges, keys.withColumn(flag, lit(True)), keys.columns, "left"
                )
            edges = edges.filter("by_node OR by_type")
        return materialize(edges.drop("node_id", "by_node", "by_type").distinct())


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    latest = max_by(struct("revision", *_TRIPLE_COLUMNS), "revision")
    return (
        rows.groupBy("line_no")
        .agg(latest.alias("newest"))
        .select("line_no", "newest.*")
    )
