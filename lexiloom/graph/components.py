"""Connected components of the semantic network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lexiloom.catalog import ENDPOINT_ID_COLUMNS
from lexiloom.execution.joins import LookupJoin, lookup, lookup_endpoints
from lexiloom.execution.snapshots import Snapshot, materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node_id, component_id, component_size)``; a component's id is its lowest node id.

    Ignores edge direction and edges with an endpoint missing from ``nodes``. Uses randomised
    contraction (Bögeholz, Brand and Todor, 2020): each node merges into the lowest-hashed node
    among itself and its neighbours. The graph shrinks by a constant factor per iteration regardless
    of its diameter, and no step collects a whole component or a hub's neighbours in one task.
    """
    node_ids = nodes.select(col("node_id").alias("id"))
    valid_edges = lookup_endpoints(
        edges.select(*ENDPOINT_ID_COLUMNS), node_ids, "id", "left_semi"
    )
    remaining_edges = Snapshot(_to_undirected(valid_edges, *ENDPOINT_ID_COLUMNS))
    leader_maps = []
    while remaining_edges.rows:
        leader_map = materialize(
            _choose_leaders(remaining_edges.frame, seed=len(leader_maps))
        )
        leader_maps.append(leader_map)
        contracted = lookup_endpoints(remaining_edges.frame, leader_map, "id")
        remaining_edges = remaining_edges.replace(
            _to_undirected(contracted, "source_leader", "destination_leader")
        )

    members = materialize(_resolve_leaders(node_ids, leader_maps))
    components = members.groupBy("leader").agg(
        F.min("id").alias("component_id"), count("*").alias("component_size")
    )
    return lookup(members, components, "leader").selectExpr(
        "id AS node_id", "component_id", "component_size"
    )


def _to_undirected(
    edges: DataFrame, source_col: str, destination_col: str
) -> DataFrame:
    canonical_edges = edges.select(
        least(source_col, destination_col), greatest(source_col, destination_col)
    ).toDF(*ENDPOINT_ID_COLUMNS)
    return canonical_edges.filter("source_id != destination_id").distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(id, leader)`` for every node with at least one edge."""

    def seeded_hash(column: str) -> Column:
        return xxhash64(lit(seed), column)

    source, destination = ENDPOINT_ID_COLUMNS
    edge_leader = when(seeded_hash(source) < seeded_hash(destination), col(source))
    candidates = edges.select(
        explode(array(*ENDPOINT_ID_COLUMNS)).alias("id"),
        edge_leader.otherwise(col(destination)).alias("leader"),
    )
    return candidates.groupBy("id").agg(
        min_by("leader", seeded_hash("leader")).alias("leader")
    )


def _resolve_leaders(node_ids: DataFrame, leader_maps: list[DataFrame]) -> DataFrame:
    """Resolve each node's final leader, joining the later, smaller mappings first."""
    *earlier_maps, next_map = [node_ids.withColumn("leader", col("id")), *leader_maps]
    resolved = next_map
    for leader_map in reversed(earlier_maps):
        # Plan the join with next_map: its size is known and its row count matches resolved.
        joined = LookupJoin(leader_map, next_map, "leader").join(
            resolved.toDF("leader", "last"), "left"
        )
        resolved = joined.select("id", coalesce("last", "leader").alias("leader"))
        next_map = leader_map
    return resolved
