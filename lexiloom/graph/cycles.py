"""Strongly connected components of a directed graph."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    nullif,
    when,
    xxhash64,
)

from lexiloom.catalog import ENDPOINT_ID_COLUMNS
from lexiloom.execution.joins import lookup, lookup_endpoints
from lexiloom.execution.snapshots import Snapshot, materialize
from lexiloom.functions.columns import explode_rows
from lexiloom.graph.hierarchy import count_degrees

# Trimming stops once an iteration retains more than this fraction of the edges.
_TRIM_THRESHOLD = 0.6
_TRAVERSAL_KEY = ("forward", "id")


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return ``(node_id, group_id, group_size, group_links)`` for every node on a cycle.

    ``edges`` must be distinct and have no self-loops. Groups are strongly connected components,
    found by forward-backward colouring in space linear in the edge count, whatever their size.
    Each node is labelled with the lowest-hashed node reachable forwards and the lowest-hashed node
    reachable backwards. If the labels match, they identify its component. Nodes that differ in
    either label cannot share a component, so edges between them are dropped before the next round.
    """
    remaining_edges = _trim_roots_and_leaves(Snapshot(edges))
    component_edges = []
    for seed in count():
        if not remaining_edges.rows:
            break
        labelled_edges = lookup_endpoints(
            remaining_edges.frame, _propagate_labels(remaining_edges.frame, seed), "id"
        )
        same_label_edges = labelled_edges.filter(
            "source_ahead = destination_ahead AND source_behind = destination_behind"
        )
        component_label = when(
            expr("source_ahead = source_behind"), col("source_ahead")
        )
        assignments = materialize(
            same_label_edges.select(
                *ENDPOINT_ID_COLUMNS, component_label.alias("group")
            )
        )
        component_edges.append(assignments.dropna())
        remaining_edges = _trim_roots_and_leaves(
            remaining_edges.replace(
                _filter_inner_edges(assignments.filter(isnull("group")))
            )
        )
    empty_edges = remaining_edges.frame.withColumn("group", col("source_id"))
    # Every member of a component is the source of at least one edge within it.
    members = (
        reduce(DataFrame.union, component_edges, empty_edges)
        .groupBy("group", "source_id")
        .count()
    )
    components = members.groupBy("group").agg(
        F.min("source_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("count").alias("group_links"),
    )
    return lookup(members, components, "group").selectExpr(
        "source_id AS node_id", "group_id", "group_size", "group_links"
    )


def _trim_roots_and_leaves(edges: Snapshot) -> Snapshot:
    """Iteratively prune roots and leaves, which cheaply removes most of a shallow hierarchy."""
    while edges.rows:
        previous_count = edges.rows
        edges = edges.replace(_filter_inner_edges(edges.frame))
        if edges.rows > previous_count * _TRIM_THRESHOLD:
            break
    return edges


def _filter_inner_edges(edges: DataFrame) -> DataFrame:
    """Keep the edges whose endpoints both have non-zero in-degree and out-degree."""
    inner_nodes = (
        count_degrees(edges).filter("parents > 0 AND children > 0").select("id")
    )
    return lookup_endpoints(edges, inner_nodes, "id", "left_semi").select(
        *ENDPOINT_ID_COLUMNS
    )


def _propagate_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(id, ahead, behind)``: the lowest-hashed nodes reachable forwards and backwards.

    Both directions propagate in the same iterations. A node adopts the best leader held by its
    neighbours, its current leader or its ``gate``. The gate is a post-dominator (every walk from
    the node passes through it) whose distance doubles along a chain by pointer jumping. A node
    whose final leader differs from its gate's is not on a cycle and is excluded.
    """
    source, destination = map(col, ENDPOINT_ID_COLUMNS)
    arcs = edges.select(
        explode_rows(
            [
                {"forward": True, "id": source, "asked": destination},
                {"forward": False, "id": destination, "asked": source},
            ]
        )
    )
    best_leader = min_by("leader", xxhash64(lit(seed), "leader"))
    state = Snapshot(_initial_leaders(arcs, best_leader), changed=F.count("*"))
    while state.metrics["changed"]:
        current_state = state.frame.select(*_TRAVERSAL_KEY, "leader", "gate")
        role_rows = explode_rows(
            {"role": role, "asked": col(role)} for role in ("leader", "gate")
        )
        requests = arcs.unionByName(
            current_state.select(*_TRAVERSAL_KEY, role_rows), allowMissingColumns=True
        )
        responses = lookup(
            requests,
            current_state.withColumnRenamed("id", "asked"),
            ["forward", "asked"],
        )
        next_state = responses.groupBy(*_TRAVERSAL_KEY).agg(
            best_leader.alias("leader"),
            _value_for_role("gate", "gate").alias("gate"),
            (best_leader != _value_for_role("leader", "asked")).alias("changed"),
            (best_leader == _value_for_role("gate", "leader")).alias("may_return"),
        )
        state = state.replace(next_state, changed=count_if("changed"))
    labels_by_node = state.frame.filter("may_return").groupBy("id")
    return labels_by_node.agg(
        F.max(when(col("forward"), col("leader"))).alias("ahead"),
        F.max(when(~col("forward"), col("leader"))).alias("behind"),
    ).dropna()


def _initial_leaders(arcs: DataFrame, best_leader: Column) -> DataFrame:
    """Pick each node's leader from itself and its neighbours; a sole neighbour is also its gate."""
    self_arcs = arcs.selectExpr(
        "explode(array(true, false)) AS forward", "id", "id AS leader"
    )
    neighbour = nullif("leader", "id")
    gate = when(F.count(neighbour) == 1, F.max(neighbour)).otherwise(col("id"))
    return (
        self_arcs.union(arcs)
        .groupBy(*_TRAVERSAL_KEY)
        .agg(best_leader.alias("leader"), gate.alias("gate"))
    )


def _value_for_role(role: str, column: str) -> Column:
    return F.max(when(col("role") == role, col(column)))
