"""Shared input readers for queries, and their SQL equivalents as common table expressions (CTEs)."""

from pyspark.sql import DataFrame, SparkSession

from lexiloom.catalog import (
    LEXICAL_NODE_TYPES,
    MODELLED_RELATIONS,
    NODE_TYPES,
    PROFILED_RELATIONS,
    SEMANTIC_CODES,
)
from lexiloom.execution.partitions import ensure_parallelism
from lexiloom.execution.snapshots import materialize
from lexiloom.operators.features import build_valid_examples
from lexiloom.operators.triples import Graph, resolve_triples
from lexiloom.sources.tables import read_table
from lexiloom.sources.word_vectors import ingest_vocabulary, ingest_word_vectors


def read_stored_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored graph's nodes."""
    return read_table(spark, data_dir, "graph_nodes")


def read_stored_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored graph's edge rows."""
    return read_table(spark, data_dir, "graph_edges")


def read_stored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored pair dataset."""
    return read_table(spark, data_dir, "pair_rows")


def read_stored_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct words of the vector file."""
    return ingest_vocabulary(read_table(spark, data_dir, "vector_lines")).select("word")


def read_stored_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Return the stored graph with the vector file's vocabulary."""
    return Graph(
        nodes=read_stored_nodes(spark, data_dir),
        edges=read_stored_edges(spark, data_dir),
        relation_types=read_table(spark, data_dir, "relation_types"),
        vocabulary=read_stored_vocabulary(spark, data_dir),
    )


def read_stored_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored semantic edges above the weight threshold that connect in-vocabulary words."""
    return resolve_triples(read_stored_graph(spark, data_dir))


def read_stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the vector file into a materialized ``(word, vector)`` table, dropping malformed lines."""
    lines = ensure_parallelism(read_table(spark, data_dir, "vector_lines"))
    return materialize(ingest_word_vectors(lines, on_malformed="drop").drop("line_no"))


def read_stored_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid feature rows as examples."""
    return build_valid_examples(read_table(spark, data_dir, "feature_rows"))


def count_sql(label_expr: str) -> str:
    """Return a SQL expression that parses a label as a count (NULL if malformed)."""
    return f"CASE WHEN regexp_full_match({label_expr}, '[0-9]{{1,9}}') THEN ({label_expr})::BIGINT END"


def class_sql(label_expr: str) -> str:
    """Return a SQL expression that converts a label to a binary class (NULL if malformed)."""
    return f"({count_sql(label_expr)} > 0)::INT"


NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
SEMANTIC_EDGE_PREDICATE = f"weight > 24 AND type_code IN {SEMANTIC_CODES}"

NODE_TYPES_CTE = f"""
node_types(node_type, type_name) AS (VALUES {", ".join(map(str, NODE_TYPES.items()))})"""

VOCABULARY_CTE = """
word_lines AS (
    SELECT *, split_part(line, ' ', 1) AS word FROM vector_lines
    WHERE NOT regexp_full_match(line, '-?[0-9]+ -?[0-9]+')
),
vocabulary AS (SELECT DISTINCT word FROM word_lines WHERE word <> '')"""

VECTORS_CTE = f"""
vector_tokens AS (SELECT *, string_split(rtrim(line, ' '), ' ')[2:] AS tokens FROM word_lines),
checked_vectors AS (
    SELECT *, word <> '' AND len(tokens) = 300 AND list_bool_and([
        regexp_full_match(t, '{NUMBER_PATTERN}')
        AND coalesce(isfinite(TRY_CAST(t AS DOUBLE)), false)
        FOR t IN tokens
    ]) AS ok
    FROM vector_tokens
),
word_vectors AS (
    SELECT word, TRY_CAST(tokens AS DOUBLE[]) AS vector, line_no FROM checked_vectors WHERE ok
    QUALIFY line_no = max(line_no) OVER (PARTITION BY word)
)"""


def build_triples_cte(
    nodes_table: str, edges_table: str, relation_types_table: str
) -> str:
    """Build the CTEs for ``named_edges`` (any type code and weight) and its ``triples`` subset."""
    return f"""{VOCABULARY_CTE},
word_nodes AS (
    SELECT * FROM {nodes_table}
    WHERE node_type IN {LEXICAL_NODE_TYPES} AND node_name IN (SELECT word FROM vocabulary)
),
named_edges AS (
    SELECT e.*, s.node_name AS source_name, d.node_name AS destination_name, t.relation_name,
           s.weight AS source_weight, d.weight AS destination_weight
    FROM {edges_table} e
    JOIN word_nodes s ON s.node_id = e.source_id
    JOIN word_nodes d ON d.node_id = e.destination_id
    JOIN {relation_types_table} t USING (type_code)
),
triples AS (SELECT * FROM named_edges WHERE {SEMANTIC_EDGE_PREDICATE})"""


TRIPLES_CTE = build_triples_cte("graph_nodes", "graph_edges", "relation_types")

DUMP_CTE = rf"""
piped_lines AS (
    SELECT line_no, line, if(line ^@ 'rid=', 'edge', 'relation_type') AS kind,
           if(kind = 'edge', [4, 3, 3, 2, 2], [5, 5, 11, 5]) AS widths,
           [substr(string_split(line, '|')[i], w + 1) FOR w, i IN widths] AS raw,
           [trim(regexp_replace(regexp_replace(v, '"$', ''), '^"', ''),
                 ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) FOR v IN raw] AS texts,
           [if(regexp_full_match(v, '-?[0-9]+'), TRY_CAST(v AS BIGINT), NULL)
            FOR v IN texts] AS ids,
           if(regexp_full_match(texts[5], '{NUMBER_PATTERN}'),
              TRY_CAST(texts[5] AS DOUBLE), NULL) AS weight,
           list_bool_and([coalesce(v NOT IN ('', '"'), false) FOR v IN raw]) AND if(
               kind = 'edge', list_count(ids[:4]) = 4 AND coalesce(isfinite(weight), false),
               ids[1] IS NOT NULL) AS ok
    FROM dump_lines WHERE line ^@ 'rid=' OR line ^@ 'rtid='
),
node_lines AS (
    SELECT line_no, line, 'node' AS kind,
           regexp_extract(line, 'eid=([0-9]+)\|n="(.+)"\|t=(-?[0-9]+)\|w=(-?[0-9]+)',
                          ['id', 'name', 'type', 'weight']) AS parts,
           TRY_CAST(parts['id'] AS BIGINT) AS node_id, parts['name'] AS node_name,
           TRY_CAST(parts['type'] AS BIGINT) AS node_type,
           TRY_CAST(parts['weight'] AS BIGINT)::DOUBLE AS weight,
           node_id IS NOT NULL AND node_type IS NOT NULL AND weight IS NOT NULL AS ok
    FROM dump_lines WHERE contains(line, 'eid=') AND NOT regexp_matches(line, '^(//|rtid=|rid=)')
),
dump_types AS (
    SELECT ids[1] AS type_code, texts[2] AS relation_name, texts[3] AS extended_name,
           texts[4] AS info, line_no
    FROM piped_lines WHERE ok AND kind = 'relation_type'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY ids[1])
),
dump_nodes AS (
    SELECT node_id, node_name, node_type, weight, line_no FROM node_lines WHERE ok
    QUALIFY line_no = max(line_no) OVER (PARTITION BY node_id)
),
dump_edges AS (
    SELECT line_no, ids[1] AS edge_id, ids[2] AS source_id, ids[3] AS destination_id,
           ids[4] AS type_code, weight
    FROM piped_lines WHERE ok AND kind = 'edge'
),
latest_dump_edges AS (
    SELECT * FROM dump_edges QUALIFY line_no = max(line_no) OVER (PARTITION BY edge_id)
)"""

DUMP_TRIPLES_CTE = (
    f"{DUMP_CTE}, {build_triples_cte('dump_nodes', 'dump_edges', 'dump_types')}"
)

VALID_ROWS_CTE = """
usable_rows AS (
    SELECT * FROM feature_rows
    WHERE len(source_features) = 20 AND len(destination_features) = 20
      AND len([x FOR x IN source_features || destination_features IF isfinite(x)]) = 40
)"""

PAIR_LABELS_CTE = f"""
pair_texts AS (
    SELECT split, source_name, destination_name, unnest({list(MODELLED_RELATIONS)}) AS relation,
           unnest([{", ".join(MODELLED_RELATIONS)}]) AS label
    FROM pair_rows
),
pair_labels AS (SELECT *, {class_sql("label")} AS class FROM pair_texts)"""

FEATURE_LABELS_CTE = rf"""
feature_records AS (
    SELECT line_no, split,
           if(json_valid(line) AND regexp_matches(line, '^\s*\{{'), line, NULL) AS record
    FROM feature_lines WHERE NOT regexp_full_match(line, '[\s\v]*')
),
feature_labels AS (
    SELECT *, json_extract_string(record, '/' || relation) AS label
    FROM (SELECT *, unnest({list(PROFILED_RELATIONS)}) AS relation FROM feature_records)
)"""
