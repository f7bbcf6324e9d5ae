"""Upsert a stream of numbered dump lines into the relation-type, node and edge tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexiloom.execution.folders import join_path
from lexiloom.execution.threads import map_concurrently
from lexiloom.sources.dump import (
    EDGE,
    KINDS,
    NODE,
    RELATION_TYPE,
    TABLE_SHAPES,
    latest,
    parse_dump,
)
from lexiloom.sources.quarantine import ValidatedInput
from lexiloom.sources.tables import SCHEMAS
from lexiloom.streaming.arrivals import for_each_batch
from lexiloom.streaming.upserts import UpsertTable

# Record kind -> (table name, key column).
_TABLES = {
    RELATION_TYPE: ("relation_types", "type_code"),
    NODE: ("graph_nodes", "node_id"),
    EDGE: ("graph_edges", "edge_id"),
}


def open_record_table(
    spark: SparkSession, output: str, kind: str, sort: bool = False
) -> UpsertTable:
    """Open the table for a record kind, keeping the row with the highest ``line_no`` per key."""
    name, key = _TABLES[kind]
    schema = f"{SCHEMAS[name]}, line_no bigint"
    path = join_path(output, name)
    sort_key = key if sort else None
    return UpsertTable(
        spark, path, schema, lambda df: latest(df, key), sorted_by=sort_key
    )


def open_quarantine_table(spark: SparkSession, output: str) -> UpsertTable:
    """Open the table of malformed lines, deduplicating redelivered lines by ``line_no``."""
    schema = "line_no bigint, kind string, line string, reason string"
    deduplicate = partial(DataFrame.dropDuplicates, subset=["line_no"])
    return UpsertTable(spark, join_path(output, "quarantine"), schema, deduplicate)


class DumpTables:
    """Maintains a dump's three record tables and its quarantine table under ``output``.

    Records with the same id are deduplicated by line number rather than arrival order. The stream
    is therefore stateless, and each batch is written without reading existing data.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark, self._output = spark, output
        self._tables = {kind: open_record_table(spark, output, kind) for kind in KINDS}
        self._quarantine = open_quarantine_table(spark, output)

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start processing a ``(line_no, line)`` stream, resuming from the last checkpoint."""
        return for_each_batch(lines, self._output, self.apply_batch, interval)

    def apply_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Parse a batch once and upsert each record kind into its table."""
        records = ValidatedInput(parse_dump(lines), partition_by="kind")
        updates = {
            table: TABLE_SHAPES[kind](records.accepted(kind))
            for kind, table in self._tables.items()
        }
        updates[self._quarantine] = records.set_aside()
        map_concurrently(
            self._spark, lambda table: table.upsert(updates[table], batch_id), updates
        )

    def read(self, kind: str) -> DataFrame:
        """Return the current records of the given kind."""
        return self._tables[kind].read()

    def quarantined(self) -> DataFrame:
        """Return the malformed lines quarantined so far."""
        return self._quarantine.read()
