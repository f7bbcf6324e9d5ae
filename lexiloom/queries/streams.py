"""Queries that stream all available data from a stored table and return the final result."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lexiloom.catalog import SEMANTIC_CODES
from lexiloom.execution.folders import scratch_path
from lexiloom.models.classifiers import train_and_test
from lexiloom.queries.inputs import (
    DUMP_CTE,
    DUMP_TRIPLES_CTE,
    FEATURE_LABELS_CTE,
    TRIPLES_CTE,
    class_sql,
    read_stored_graph,
    read_stored_vocabulary,
)
from lexiloom.sources.dump import EDGE, NODE, RELATION_TYPE
from lexiloom.sources.tables import read_table, table_path
from lexiloom.streaming.arrivals import read_table_stream
from lexiloom.streaming.dump_tables import DumpTables
from lexiloom.streaming.dump_triples import DumpTriples
from lexiloom.streaming.label_rates import LabelRates
from lexiloom.streaming.pair_labels import PairLabels
from lexiloom.streaming.pair_scoring import PairScoring


def _read_input_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table_stream(spark, table_path(data_dir, table), table)


def stream_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream dump lines into the three graph tables and return the latest record for each id."""
    tables = DumpTables(spark, scratch_path(spark, "dump-tables"))
    tables.start(_read_input_stream(spark, data_dir, "dump_lines")).awaitTermination()
    columns = {
        RELATION_TYPE: [
            "type_code AS record_id",
            "line_no",
            "relation_name AS record_name",
        ],
        EDGE: [
            "edge_id AS record_id",
            "line_no",
            "type_code AS record_type",
            "source_id",
            "destination_id",
            "weight",
        ],
        NODE: [
            "node_id AS record_id",
            "line_no",
            "node_name AS record_name",
            "node_type AS record_type",
            "weight",
        ],
    }
    record_dfs = [
        tables.read(kind).selectExpr(f"'{kind}' AS kind", *columns[kind])
        for kind in columns
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), record_dfs
    )


CURRENT_RECORDS_SQL = f"""
WITH {DUMP_CTE}
SELECT 'edge' AS kind, edge_id AS record_id, line_no, NULL::VARCHAR AS record_name,
       type_code AS record_type, source_id, destination_id, weight
FROM latest_dump_edges
UNION ALL SELECT 'node', node_id, line_no, node_name, node_type, NULL, NULL, weight FROM dump_nodes
UNION ALL SELECT 'relation_type', type_code, line_no, relation_name, NULL, NULL, NULL, NULL
FROM dump_types
"""


def stream_dump_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build semantic triples from a dump whose edges may precede their nodes."""
    vocabulary = read_stored_vocabulary(spark, data_dir)
    triples = DumpTriples(spark, scratch_path(spark, "dump-triples"), vocabulary)
    triples.start(_read_input_stream(spark, data_dir, "dump_lines")).awaitTermination()
    return triples.read()


DUMP_TRIPLES_SQL = f"""
WITH {DUMP_TRIPLES_CTE}
SELECT line_no, edge_id, source_name, relation_name, destination_name, weight FROM triples
"""


def stream_pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each word pair's relation labels from an edge stream, ignoring redelivered edges."""
    graph = replace(
        read_stored_graph(spark, data_dir),
        edges=_read_input_stream(spark, data_dir, "graph_edges"),
    )
    labels = PairLabels(spark, scratch_path(spark, "pair-labels"))
    labels.start(graph).awaitTermination()
    return labels.read()


PAIR_LABELS_SQL = f"""
WITH {TRIPLES_CTE}
SELECT source_name, destination_name, relation_name, count(DISTINCT edge_id) AS edges,
       max(weight) AS max_weight, coalesce(max(weight) > 50, false)::INT AS label
FROM named_edges WHERE type_code IN {SEMANTIC_CODES} GROUP BY ALL
"""


def stream_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor class balance and corrupt line counts in a stream of feature lines."""
    rates = LabelRates(spark, scratch_path(spark, "label-rates"))
    rates.start(_read_input_stream(spark, data_dir, "feature_lines")).awaitTermination()
    return rates.read()


LABEL_RATES_SQL = f"""
WITH {FEATURE_LABELS_CTE}
SELECT split, relation, count(record) AS records, count(*) - records AS corrupt_lines,
       count(*) FILTER (class = 1) AS positives, records - count(class) AS unknowns,
       positives / nullif(records, 0) AS rate
FROM (SELECT *, {class_sql("label")} AS class FROM feature_labels) GROUP BY split, relation
"""


def stream_pair_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed test pairs for the is-a relation with a saved and reloaded random forest."""
    train_df, _ = train_and_test(read_table(spark, data_dir, "feature_rows"))
    _, test_stream = train_and_test(_read_input_stream(spark, data_dir, "feature_rows"))
    scoring = PairScoring(spark, scratch_path(spark, "pair-scoring"))
    scoring.train_once(train_df)
    scoring.start(test_stream).awaitTermination()
    return scoring.read()
