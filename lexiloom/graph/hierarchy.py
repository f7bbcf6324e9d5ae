"""Algorithms on the is-a hierarchy, whose edges point from a word to its hypernyms.

The hierarchy is mostly shallow but has long chains and cycles, so these algorithms double the
path length in each iteration instead of advancing one hop at a time.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from lexiloom.catalog import ENDPOINT_ID_COLUMNS, ISA_CODE, PAIR_COLUMNS
from lexiloom.execution.joins import expand, lookup, lookup_endpoints
from lexiloom.execution.partitions import limit_task_size
from lexiloom.execution.snapshots import Snapshot, materialize
from lexiloom.functions.columns import null_as_false
from lexiloom.operators.triples import Selection, filter_semantic_edges

# Longer than any simple path. Caps the hop count when pointer jumping inside a cycle.
_INFINITE_HOPS = 2**60
# Estimated size of one path in a task's hash table.
_PATH_BYTES = 96


def get_isa_edges(edges: DataFrame) -> DataFrame:
    """Return distinct attested is-a edges ``(source_id, destination_id)``, excluding self-loops."""
    attested_edges = filter_semantic_edges(edges, Selection(relation_codes=[ISA_CODE]))
    return (
        attested_edges.filter("source_id != destination_id")
        .select(*ENDPOINT_ID_COLUMNS)
        .distinct()
    )


def count_degrees(edges: DataFrame) -> DataFrame:
    """Count the ``parents`` (out-degree) and ``children`` (in-degree) of each node in ``edges``."""
    endpoints = edges.select(posexplode(array(*ENDPOINT_ID_COLUMNS)).alias("end", "id"))
    return endpoints.groupBy("id").agg(
        count_if(col("end") == 0).alias("parents"),
        count_if(col("end") == 1).alias("children"),
    )


def find_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Find redundant edges x -> z that are implied by a path x -> y -> z through a witness y.

    Each edge is expanded with the parents of x or the children of z, whichever are fewer. This
    avoids the Cartesian product of a hub's children and parents.
    """
    edges = materialize(edges)
    first_hop = edges.toDF("source_id", "witness_id")
    second_hop = edges.toDF("witness_id", "destination_id")
    few_parents = col("few_parents")
    with_degrees = lookup_endpoints(edges, count_degrees(edges), "id")
    direction_expr = "source_parents <= destination_children AS few_parents"
    oriented = materialize(
        with_degrees.selectExpr(*ENDPOINT_ID_COLUMNS, direction_expr)
    )
    parent_candidates = expand(
        oriented.filter(few_parents).select(*ENDPOINT_ID_COLUMNS),
        first_hop,
        "source_id",
    )
    child_candidates = expand(
        oriented.filter(~few_parents).select(*ENDPOINT_ID_COLUMNS),
        second_hop,
        "destination_id",
    )
    triangles = lookup(
        parent_candidates, second_hop, second_hop.columns, "left_semi"
    ).unionByName(lookup(child_candidates, first_hop, first_hop.columns, "left_semi"))
    return triangles.groupBy(*ENDPOINT_ID_COLUMNS).agg(
        count("*").alias("witnesses"), F.min("witness_id").alias("first_witness_id")
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return ``(node_id, ancestor_id, hops)`` for every ancestor at any distance.

    Once all pairs within ``max_hops`` are known, a shortest path of up to twice that length is a
    path of exactly ``max_hops`` followed by a known path. Each iteration writes only the new pairs
    and scales its task count to the estimated number of paths.
    """
    direct_paths = edges.toDF("node_id", "ancestor_id").withColumn("hops", lit(1))
    layer = Snapshot(direct_paths, nodes=approx_count_distinct("node_id"))
    node_count = layer.metrics["nodes"] or 1
    pair_count = layer.rows
    layers = [layer.frame]
    max_hops = 1
    frontier_size = layer.rows
    while frontier_size:
        with limit_task_size(
            edges, (pair_count + frontier_size * pair_count // node_count) * _PATH_BYTES
        ):
            new_paths = _extend_paths(
                max_hops, layer.frame, reduce(DataFrame.union, layers)
            )
            max_hops *= 2
            layer = Snapshot(new_paths, at_reach=count_if(col("hops") == max_hops))
        layers.append(layer.frame)
        pair_count = pair_count + layer.rows
        frontier_size = layer.metrics["at_reach"]
    return reduce(DataFrame.union, layers)


def _extend_paths(
    max_hops: int, latest_layer: DataFrame, known_paths: DataFrame
) -> DataFrame:
    """Find the pairs whose distance is greater than ``max_hops`` and at most ``2 * max_hops``."""
    frontier = (
        latest_layer.filter(col("hops") == max_hops)
        .drop("hops")
        .toDF("node_id", "via_id")
    )
    extended_paths = expand(
        frontier, known_paths.withColumnRenamed("node_id", "via_id"), "via_id"
    ).select("node_id", "ancestor_id", (col("hops") + max_hops).alias("hops"))
    existing_paths = lookup(
        known_paths, frontier.select("node_id").distinct(), "node_id", "left_semi"
    )
    shortest_paths = (
        extended_paths.filter("node_id != ancestor_id")
        .unionByName(existing_paths)
        .groupBy("node_id", "ancestor_id")
        .agg(F.min("hops").alias("hops"))
    )
    return shortest_paths.filter(col("hops") > max_hops)


def find_nearest_roots(edges: DataFrame) -> DataFrame:
    """Return the nearest root of each node in ``edges`` as ``(node_id, root_id, depth)``.

    A root is a node without parents; ties are broken by lowest id. Nodes that cannot reach a root
    get nulls. The state has one row per edge, holding the best route found through that edge.
    Each iteration relaxes an edge with its target's best route and, if the target has one parent,
    points it at that parent. This pointer jumping halves chains without building the closure.
    """
    edges = materialize(edges)
    roots = count_degrees(edges).filter("parents = 0")
    # Seed each root with a zero-length route to itself, on an edge with a null target.
    root_routes = roots.selectExpr(
        "id AS node_id", "named_struct('depth', 0L, 'root_id', id) AS route"
    )
    arcs = edges.selectExpr(
        "source_id AS node_id", "destination_id AS target_id", "1L AS hops"
    )
    state = Snapshot(
        arcs.unionByName(root_routes, allowMissingColumns=True), improved=count("route")
    )
    while state.metrics["improved"]:
        state = state.replace(
            _relax_and_jump(state.frame), improved=count_if("improved")
        )
    best_routes = state.frame.groupBy("node_id").agg(F.min("route").alias("route"))
    return best_routes.select(
        "node_id", "route.root_id", col("route.depth").cast("int").alias("depth")
    )


def _relax_and_jump(arcs: DataFrame) -> DataFrame:
    has_single_arc = count("*") == 1
    targets = arcs.groupBy(col("node_id").alias("target_id")).agg(
        F.min("route").alias("onward"),
        when(has_single_arc, F.min("target_id")).alias("next_id"),
        when(has_single_arc, F.min("hops")).alias("next_hops"),
    )
    target_route = col("onward")
    hops = col("hops")
    candidate_route = struct(
        (target_route["depth"] + hops).alias("depth"),
        target_route["root_id"].alias("root_id"),
    )
    best_route = least("route", when(target_route.isNotNull(), candidate_route))
    jump_hops = least(hops + col("next_hops"), lit(_INFINITE_HOPS))
    return lookup(arcs, targets, "target_id", "left").select(
        "node_id",
        coalesce("next_id", "target_id").alias("target_id"),
        when(isnull("next_id"), hops).otherwise(jump_hops).alias("hops"),
        best_route.alias("route"),
        (~best_route.eqNullSafe(col("route"))).alias("improved"),
    )


def find_ancestors(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ancestors of the given ``(name, node_id)`` rows as ``(name, ancestor_id, hops)``.

    Start nodes are included at 0 hops. Only new or shortened paths are expanded, along the edges
    and along jumps of 2, 4, 8, ... hops through each node's lowest-id parent (binary lifting).
    A chain takes O(log n) iterations, and no ancestor lists are built for unreachable nodes.
    """
    direct_paths = Snapshot(
        edges.toDF("via_id", "ancestor_id").withColumn("hops", lit(1))
    )
    first_parents = direct_paths.frame.groupBy("via_id").agg(
        F.min("ancestor_id").alias("ancestor_id")
    )
    jumps = Snapshot(first_parents)
    jump_hops = 1
    traversal_edges = direct_paths.frame
    initial_state = start_nodes.selectExpr(
        "name", "node_id AS ancestor_id", "0 AS hops", "true AS fresh"
    )
    state = Snapshot(initial_state, fresh=count("*"))
    while state.metrics["fresh"]:
        frontier = (
            state.frame.filter("fresh").drop("fresh").toDF("name", "via_id", "before")
        )
        candidates = expand(frontier, traversal_edges, "via_id").selectExpr(
            "name", "ancestor_id", "before + hops AS offered"
        )
        shortest_paths = (
            candidates.unionByName(state.frame, allowMissingColumns=True)
            .groupBy("name", "ancestor_id")
            .agg(
                F.min("hops").alias("known"),
                F.min(least("hops", "offered")).alias("hops"),
            )
        )
        next_state = shortest_paths.selectExpr(
            "name", "ancestor_id", "hops", "NOT hops <=> known AS fresh"
        )
        state = state.replace(next_state, fresh=count_if("fresh"))
        if state.metrics["fresh"] and jumps.rows and 2 * jump_hops <= direct_paths.rows:
            doubled_jumps = lookup(
                jumps.frame.toDF("start_id", "via_id"), jumps.frame, "via_id"
            )
            jumps = Snapshot(
                doubled_jumps.selectExpr("start_id AS via_id", "ancestor_id")
            )
            jump_hops *= 2
            traversal_edges = traversal_edges.union(
                jumps.frame.withColumn("hops", lit(jump_hops))
            )
    return state.frame.drop("fresh")


def find_common_hypernyms(
    pairs: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Find the common hypernym with the fewest total hops for each distinct name pair.

    A name matches all nodes with that name. Ties are broken by lowest id, and pairs with no common
    hypernym get nulls. Each pair scans the shorter of its two ancestor lists and probes the other.
    """
    pairs = materialize(pairs.select(*PAIR_COLUMNS).dropna().distinct())
    names = pairs.select(explode(array(*PAIR_COLUMNS)).alias("name")).distinct()
    start_nodes = lookup(
        nodes.selectExpr("node_name AS name", "node_id"), names, "name", "left_semi"
    )
    ancestors = find_ancestors(start_nodes, edges)

    should_swap = col("source_count") > col("destination_count")
    source, destination = map(col, PAIR_COLUMNS)
    oriented = lookup_endpoints(
        pairs, ancestors.groupBy("name").count(), "name"
    ).select(
        *PAIR_COLUMNS,
        when(should_swap, destination).otherwise(source).alias("walked"),
        when(should_swap, source).otherwise(destination).alias("probed"),
    )
    scan_side = ancestors.toDF("walked", "hypernym_id", "walked_hops")
    candidates = expand(materialize(oriented), scan_side, "walked")
    common_ancestors = lookup(
        candidates,
        ancestors.toDF("probed", "hypernym_id", "probed_hops"),
        ["probed", "hypernym_id"],
    )
    scan_hops = col("walked_hops")
    probe_hops = col("probed_hops")
    is_source_scanned = null_as_false(col("walked") == source)
    match_struct = struct(
        (scan_hops + probe_hops).alias("hops"),
        "hypernym_id",
        when(is_source_scanned, scan_hops).otherwise(probe_hops).alias("source_hops"),
        when(is_source_scanned, probe_hops)
        .otherwise(scan_hops)
        .alias("destination_hops"),
    )
    matches = common_ancestors.select(
        *PAIR_COLUMNS, match_struct.alias("meeting")
    ).unionByName(pairs, True)
    nearest = matches.groupBy(*PAIR_COLUMNS).agg(F.min("meeting").alias("meeting"))
    return nearest.select(*PAIR_COLUMNS, "meeting.*").drop("hops")
