"""Queries that profile the stored graph and find edges that need curation."""

from pyspark.sql import DataFrame, SparkSession

from lexiloom.catalog import SEMANTIC_CODES
from lexiloom.graph import curation, profile, sketches
from lexiloom.graph.chain_rules import mine_chain_rules
from lexiloom.graph.components import connected_components
from lexiloom.graph.cores import core_numbers
from lexiloom.graph.pagerank import pagerank
from lexiloom.operators.triples import register_views, filter_semantic_edges
from lexiloom.queries.inputs import (
    SEMANTIC_EDGE_PREDICATE,
    NODE_TYPES_CTE,
    TRIPLES_CTE,
    VOCABULARY_CTE,
    read_stored_edges,
    read_stored_graph,
    read_stored_nodes,
    read_stored_triples,
)
from lexiloom.sources.tables import read_table


def graph_views_type_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the graph as five SQL views and count edges by relation and endpoint node types."""
    graph = read_stored_graph(spark, data_dir)
    register_views(graph)
    return profile.type_signatures(graph)


TYPE_SIGNATURES_SQL = f"""
WITH {VOCABULARY_CTE}, {NODE_TYPES_CTE},
ends AS (
    SELECT node_id, coalesce(type_name, 'unknown') AS type_name,
           node_name IN (SELECT word FROM vocabulary) AS is_word
    FROM graph_nodes LEFT JOIN node_types USING (node_type)
)
SELECT type_code, s.type_name AS source_type, d.type_name AS destination_type, relation_name,
       count(*) AS edges, count(*) FILTER (s.is_word AND d.is_word) AS vocabulary_edges
FROM graph_edges JOIN ends s ON s.node_id = source_id JOIN ends d ON d.node_id = destination_id
LEFT JOIN relation_types USING (type_code) GROUP BY ALL
"""


def graph_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity violations that would make a dataset build silently drop or double-count rows."""
    nodes = read_stored_nodes(spark, data_dir)
    edges = read_stored_edges(spark, data_dir)
    return profile.integrity_report(
        nodes, edges, read_table(spark, data_dir, "relation_types")
    )


GRAPH_INTEGRITY_SQL = """
WITH e AS (SELECT DISTINCT * FROM graph_edges), ids AS (SELECT node_id FROM graph_nodes)
SELECT 'repeated_edge_rows' AS check_name, count(*) - count(DISTINCT edge_id) AS violations,
       count(*) AS checked FROM graph_edges
UNION ALL SELECT 'missing_source', count(*) FILTER (source_id NOT IN (FROM ids)), count(*) FROM e
UNION ALL SELECT 'missing_destination', count(*) FILTER (destination_id NOT IN (FROM ids)),
                 count(*) FROM e
UNION ALL SELECT 'undeclared_relation',
                 count(*) FILTER (type_code NOT IN (SELECT type_code FROM relation_types)),
                 count(*) FROM e
UNION ALL SELECT 'null_edge_weight', count(*) - count(weight), count(*) FROM e
UNION ALL SELECT 'self_loop', count(*) FILTER (source_id = destination_id), count(*) FROM e
UNION ALL SELECT 'parallel_edges',
                 count(*) - count(DISTINCT (source_id, destination_id, type_code)), count(*) FROM e
UNION ALL SELECT 'unnamed_node', count(*) FILTER (coalesce(node_name, '') = ''), count(*)
          FROM graph_nodes
UNION ALL SELECT 'unlinked_node', count(*) FILTER (
                     node_id NOT IN (SELECT source_id FROM e UNION SELECT destination_id FROM e)
                 ), count(*) FROM graph_nodes
"""


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute node degree statistics over semantic edges to identify hubs that dominate the dataset."""
    return profile.node_degrees(
        read_stored_nodes(spark, data_dir), read_stored_edges(spark, data_dir)
    )


NODE_DEGREES_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM graph_edges WHERE {SEMANTIC_EDGE_PREDICATE}),
halves AS (
    SELECT source_id AS node_id, destination_id AS other_id, false AS enters, * FROM e
    UNION ALL SELECT destination_id, source_id, true, * FROM e
)
SELECT node_id, node_name, count(*) FILTER (NOT enters) AS out_edges,
       count(*) FILTER (enters) AS in_edges,
       count(DISTINCT other_id) FILTER (other_id <> node_id) AS neighbours,
       count(DISTINCT type_code) AS relations,
       coalesce(sum(halves.weight) FILTER (enters), 0) AS in_weight
FROM graph_nodes LEFT JOIN halves USING (node_id) GROUP BY node_id, node_name
"""


def strongest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five destinations by weight for each word and semantic relation."""
    return profile.strongest_neighbours(read_stored_triples(spark, data_dir))


STRONGEST_NEIGHBOURS_SQL = f"""
WITH {TRIPLES_CTE}
SELECT source_name, relation_name,
       row_number() OVER (
           PARTITION BY source_name, relation_name ORDER BY max(weight) DESC, destination_name
       )::INT AS rank,
       destination_name, max(weight) AS weight
FROM triples GROUP BY source_name, relation_name, destination_name QUALIFY rank <= 5
"""


def inverse_relation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reliable part, cause and product edges whose inverse is missing, low-weight or negative."""
    return curation.find_inverse_relation_gaps(read_stored_edges(spark, data_dir))


INVERSE_RELATION_GAPS_SQL = """
WITH inverses(type_code, inverse_code) AS (
    VALUES (9, 10), (10, 9), (41, 42), (42, 41), (53, 54), (54, 53)
),
links AS (
    SELECT source_id, destination_id, type_code, max(weight) AS weight FROM graph_edges GROUP BY ALL
)
SELECT l.*, inverse_code::BIGINT AS inverse_code, m.weight AS mirror_weight,
       CASE WHEN m.weight IS NULL THEN 'absent' WHEN m.weight < 0 THEN 'denied'
            ELSE 'weak' END AS status
FROM links l JOIN inverses USING (type_code)
LEFT JOIN links m ON m.source_id = l.destination_id AND m.destination_id = l.source_id
                 AND m.type_code = inverse_code
WHERE l.weight > 50 AND l.source_id <> l.destination_id AND coalesce(m.weight, 0) <= 50
"""


def contradicting_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find word pairs for which the graph both asserts and negates a relation."""
    nodes = read_stored_nodes(spark, data_dir)
    edges = read_stored_edges(spark, data_dir)
    return curation.find_contradicting_edges(nodes, edges)


CONTRADICTING_EDGES_SQL = f"""
WITH e AS (
    SELECT DISTINCT * FROM graph_edges
    WHERE type_code IN {SEMANTIC_CODES} AND (weight > 24 OR weight < 0)
),
marked AS (
    SELECT *, min(weight) OVER link < 0 AND max(weight) OVER link > 24 AS clash FROM e
    WINDOW link AS (PARTITION BY source_id, destination_id, type_code)
),
named AS (SELECT node_id, node_name FROM graph_nodes WHERE node_name <> '')
SELECT s.node_name AS source_name, d.node_name AS destination_name, type_code,
       count(*) FILTER (weight > 24) AS asserting, count(*) FILTER (weight < 0) AS denying,
       max(weight) AS max_weight, min(weight) AS min_weight, bool_or(clash) AS same_nodes
FROM marked JOIN named s ON s.node_id = source_id JOIN named d ON d.node_id = destination_id
GROUP BY ALL HAVING asserting > 0 AND denying > 0
"""


def inherited_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing part, location and attribute edges that a word inherits from its hypernyms."""
    return curation.infer_inherited_relations(read_stored_edges(spark, data_dir))


INHERITED_RELATIONS_SQL = """
WITH reliable AS (
    SELECT source_id, destination_id, type_code, max(weight) AS weight FROM graph_edges
    WHERE weight > 50 AND source_id <> destination_id GROUP BY ALL
),
support AS (
    SELECT isa.source_id, fact.destination_id, fact.type_code, fact.source_id AS via,
           least(isa.weight, fact.weight) AS weakest
    FROM reliable isa JOIN reliable fact ON fact.source_id = isa.destination_id
    WHERE isa.type_code = 6 AND fact.type_code IN (9, 15, 17)
      AND fact.destination_id <> isa.source_id
)
SELECT source_id, destination_id, type_code, count(*) AS supporters, max(weakest) AS strength,
       first(via ORDER BY weakest DESC, via) AS via_id
FROM support ANTI JOIN graph_edges USING (source_id, destination_id, type_code) GROUP BY ALL
"""


def relation_chain_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules in which a chain of two relations implies a third, with confidence and coverage."""
    return mine_chain_rules(read_stored_edges(spark, data_dir))


CHAIN_RULES_SQL = f"""
WITH links AS (
    SELECT DISTINCT source_id AS x, destination_id AS z, type_code AS implied_code FROM graph_edges
    WHERE {SEMANTIC_EDGE_PREDICATE} AND weight > 50 AND source_id <> destination_id
),
chains AS (
    SELECT *, count(*) OVER (PARTITION BY first_code, second_code) AS chained_pairs
    FROM (
        SELECT DISTINCT a.implied_code AS first_code, b.implied_code AS second_code, a.x, b.z
        FROM links a JOIN links b ON b.x = a.z WHERE a.x <> b.z
    )
)
SELECT first_code, second_code, implied_code, chained_pairs, count(*) AS confirmed_pairs,
       count(*) / chained_pairs AS confidence, count(*) / any_value(all_links) AS coverage
FROM chains JOIN (SELECT *, count(*) OVER (PARTITION BY implied_code) AS all_links FROM links)
USING (x, z) GROUP BY first_code, second_code, implied_code, chained_pairs
"""


def semantic_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the semantic graph to identify isolated subgraphs."""
    edges = filter_semantic_edges(read_stored_edges(spark, data_dir))
    return connected_components(read_stored_nodes(spark, data_dir), edges)


def node_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's PageRank in the weighted semantic graph."""
    nodes = read_stored_nodes(spark, data_dir)
    scores = pagerank(nodes, filter_semantic_edges(read_stored_edges(spark, data_dir)))
    return nodes.join(scores, "node_id").select("node_id", "node_name", "score")


def dense_word_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's k-core number, for selecting a densely connected vocabulary."""
    return core_numbers(read_stored_triples(spark, data_dir))


def approx_relation_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sources, destinations and node pairs per relation."""
    return sketches.relation_cardinalities(read_stored_edges(spark, data_dir))


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each relation's weight percentiles, for choosing the reliable-edge threshold."""
    return sketches.weight_quantiles(read_stored_edges(spark, data_dir))


def approx_hub_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the destinations that account for at least 1% of a relation's edges."""
    return sketches.find_hub_destinations(read_stored_edges(spark, data_dir))
