"""Queries over the is-a hierarchy of the stored graph."""

from pyspark.sql import DataFrame, SparkSession

from lexiloom.graph import hierarchy
from lexiloom.graph.cycles import find_cyclic_components
from lexiloom.queries.inputs import (
    read_stored_edges,
    read_stored_nodes,
    read_stored_pairs,
)


def _read_isa_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.get_isa_edges(read_stored_edges(spark, data_dir))


_LINKS_CTE = """
links AS (
    SELECT DISTINCT source_id, destination_id FROM graph_edges
    WHERE type_code = 6 AND weight > 24 AND source_id <> destination_id
)"""

# Breadth-first search from every node, skipping (node, ancestor) pairs that were already visited.
_CLOSURE_CTE = f"""RECURSIVE {_LINKS_CTE},
closure(node_id, ancestor_id, hops) USING KEY (node_id, ancestor_id) AS (
    SELECT source_id, destination_id, 1 FROM links
    UNION ALL
    SELECT DISTINCT c.node_id, l.destination_id, c.hops + 1
    FROM closure c JOIN links l ON l.source_id = c.ancestor_id
    WHERE l.destination_id <> c.node_id AND NOT EXISTS (
        FROM recurring.closure r WHERE r.node_id = c.node_id AND r.ancestor_id = l.destination_id
    )
)"""


def isa_shortcut_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant is-a edges that are already implied by a two-hop path."""
    return hierarchy.find_shortcut_edges(_read_isa_links(spark, data_dir))


SHORTCUT_LINKS_SQL = f"""
WITH {_LINKS_CTE}
SELECT l.source_id, l.destination_id, count(*) AS witnesses, min(b.source_id) AS first_witness_id
FROM links l JOIN links a ON a.source_id = l.source_id
JOIN links b ON b.source_id = a.destination_id AND b.destination_id = l.destination_id
GROUP BY ALL
"""


def isa_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all direct and indirect hypernyms of every node, with their distance."""
    return hierarchy.transitive_closure(_read_isa_links(spark, data_dir))


ISA_CLOSURE_SQL = f"WITH {_CLOSURE_CTE} SELECT * FROM closure"


def taxonomy_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest root and the depth of every node in the hierarchy."""
    return hierarchy.find_nearest_roots(_read_isa_links(spark, data_dir))


TAXONOMY_DEPTH_SQL = f"""
WITH {_CLOSURE_CTE},
nodes AS (SELECT source_id AS node_id FROM links UNION SELECT destination_id FROM links),
routes AS (
    FROM (FROM closure UNION ALL SELECT node_id, node_id, 0 FROM nodes)
    WHERE ancestor_id NOT IN (SELECT source_id FROM links)
)
SELECT node_id, first(ancestor_id ORDER BY hops, ancestor_id) AS root_id, min(hops) AS depth
FROM nodes LEFT JOIN routes USING (node_id) GROUP BY node_id
"""


def taxonomy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find is-a cycles: strongly connected components whose nodes are each other's hypernyms."""
    return find_cyclic_components(_read_isa_links(spark, data_dir))


TAXONOMY_CYCLES_SQL = f"""
WITH {_CLOSURE_CTE},
members AS (
    SELECT a.node_id, least(a.node_id, min(a.ancestor_id)) AS group_id, count(*) + 1 AS group_size
    FROM closure a JOIN closure b ON b.node_id = a.ancestor_id AND b.ancestor_id = a.node_id
    GROUP BY a.node_id
),
inside AS (
    SELECT s.group_id, count(*) AS group_links
    FROM links JOIN members s ON s.node_id = source_id
    JOIN members d ON d.node_id = destination_id AND d.group_id = s.group_id GROUP BY ALL
)
SELECT node_id, group_id, group_size, group_links FROM members JOIN inside USING (group_id)
"""


def pair_common_hypernym(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest common hypernym of each dataset pair, with its distance from both words."""
    pairs = read_stored_pairs(spark, data_dir)
    nodes = read_stored_nodes(spark, data_dir)
    return hierarchy.find_common_hypernyms(
        pairs, nodes, _read_isa_links(spark, data_dir)
    )


COMMON_HYPERNYM_SQL = f"""
WITH {_CLOSURE_CTE},
reached AS (
    SELECT node_name, ancestor_id, min(hops) AS hops
    FROM (FROM closure UNION ALL SELECT node_id, node_id, 0 FROM graph_nodes)
    JOIN graph_nodes USING (node_id) GROUP BY ALL
),
pairs AS (
    SELECT DISTINCT source_name, destination_name FROM pair_rows
    WHERE source_name IS NOT NULL AND destination_name IS NOT NULL
),
nearest AS (
    SELECT pairs.*, s.ancestor_id AS hypernym_id, s.hops AS source_hops, d.hops AS destination_hops
    FROM pairs JOIN reached s ON s.node_name = source_name
    JOIN reached d ON d.node_name = destination_name AND d.ancestor_id = s.ancestor_id
    QUALIFY row_number() OVER (
        PARTITION BY source_name, destination_name ORDER BY s.hops + d.hops, s.ancestor_id
    ) = 1
)
SELECT * FROM pairs LEFT JOIN nearest USING (source_name, destination_name)
"""
