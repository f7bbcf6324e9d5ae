"""Mine chain rules, where two relations x -> y -> z imply a third from x to z, and score them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    lit,
    struct,
    xxhash64,
)

from lexiloom.catalog import ENDPOINT_ID_COLUMNS, RELIABLE_WEIGHT
from lexiloom.execution.joins import expand, lookup, lookup_endpoints
from lexiloom.execution.snapshots import materialize
from lexiloom.graph.hierarchy import count_degrees
from lexiloom.operators.triples import Selection, filter_semantic_edges

# An intermediate node is a hub if it has more than this many two-hop paths per incident edge.
HUB_PATHS_PER_EDGE = 16

_CODE_COLUMNS = ["first_code", "second_code"]
_CLASS_COLUMNS = ["source_class", "destination_class"]


def mine_chain_rules(
    edges: DataFrame, reliable_above: float = RELIABLE_WEIGHT
) -> DataFrame:
    """Count chained and confirmed node pairs for each (first, second, implied) relation triple.

    Uses distinct, reliable semantic edges, excluding self-loops. Each pair counts once, regardless
    of the number of intermediate nodes. ``confidence`` is the fraction of chained pairs that have
    the implied relation; ``coverage`` is the fraction of that relation's edges the chain explains.
    """
    reliable_edges = filter_semantic_edges(edges, Selection(reliable_above)).filter(
        "source_id != destination_id"
    )
    distinct_edges = materialize(
        reliable_edges.select(*ENDPOINT_ID_COLUMNS, "type_code").distinct()
    )
    degrees = materialize(count_degrees(distinct_edges))
    first_hop = distinct_edges.toDF("source_id", "id", "first_code")
    second_hop = distinct_edges.toDF("id", "destination_id", "second_code")
    implied_edges = distinct_edges.toDF(*ENDPOINT_ID_COLUMNS, "implied_code")
    return (
        _count_confirmed_pairs(first_hop, second_hop, implied_edges, degrees)
        .join(_count_chained_pairs(first_hop, second_hop, degrees), _CODE_COLUMNS)
        .join(implied_edges.groupBy("implied_code").count(), "implied_code")
        .selectExpr(
            *_CODE_COLUMNS,
            "implied_code",
            "chained_pairs",
            "confirmed_pairs",
            "confirmed_pairs / chained_pairs AS confidence",
            "confirmed_pairs / count AS coverage",
        )
    )


def _count_confirmed_pairs(
    first_hop: DataFrame,
    second_hop: DataFrame,
    implied_edges: DataFrame,
    degrees: DataFrame,
) -> DataFrame:
    """Count the edges that close a two-hop path, expanding from the lower-degree endpoint."""
    direction_expr = "source_parents <= destination_children AS forward"
    oriented = materialize(
        lookup_endpoints(implied_edges, degrees, "id").selectExpr(
            *implied_edges.columns, direction_expr
        )
    )
    forward = expand(oriented.filter("forward"), first_hop, "source_id")
    backward = expand(oriented.filter("NOT forward"), second_hop, "destination_id")
    triangles = lookup(forward, second_hop, ["id", "destination_id"]).unionByName(
        lookup(backward, first_hop, ["source_id", "id"])
    )
    confirmed_count = count_distinct(*ENDPOINT_ID_COLUMNS).alias("confirmed_pairs")
    return triangles.groupBy(*_CODE_COLUMNS, "implied_code").agg(confirmed_count)


def _count_chained_pairs(
    first_hop: DataFrame, second_hop: DataFrame, degrees: DataFrame
) -> DataFrame:
    """Count distinct chained pairs without enumerating the paths through hubs.

    Sources and destinations are each grouped into classes by their set of adjacent hubs. If two
    classes share a hub, all their pairs are chained, so the count is the product of their sizes.
    Paths through non-hub nodes are enumerated and counted only if their classes share no hub.
    """
    parents = col("parents").cast("double")
    children = col("children")
    is_hub = parents * children > HUB_PATHS_PER_EDGE * (parents + children)
    hubs = materialize(degrees.filter(is_hub).select("id"))
    sources, source_classes = _group_by_hub_set(first_hop, hubs, "source", "first_code")
    destinations, destination_classes = _group_by_hub_set(
        second_hop, hubs, "destination", "second_code"
    )
    hub_class_pairs = materialize(
        expand(source_classes, destination_classes, "id").drop("id").distinct()
    )

    non_hub_pairs = (
        expand(lookup(first_hop, hubs, "id", "left_anti"), second_hop, "id")
        .drop("id")
        .distinct()
    )
    with_classes = lookup(
        non_hub_pairs, sources, ["source_id", "first_code"], "left", first_hop
    )
    with_classes = lookup(
        with_classes,
        destinations,
        ["destination_id", "second_code"],
        "left",
        second_hop,
    )
    class_counts = with_classes.groupBy(*_CODE_COLUMNS, *_CLASS_COLUMNS).agg(
        count("*").alias("pairs")
    )
    non_hub_counts = class_counts.join(
        hub_class_pairs, _CODE_COLUMNS + _CLASS_COLUMNS, "left_anti"
    )

    two_cycles = first_hop.join(
        second_hop.toDF("id", "source_id", "second_code"), ["source_id", "id"]
    )
    self_pair_corrections = (
        two_cycles.drop("id").distinct().selectExpr(*_CODE_COLUMNS, "-1 AS pairs")
    )
    hub_counts = hub_class_pairs.selectExpr(
        *_CODE_COLUMNS, "source_size * destination_size AS pairs"
    )
    partial_counts = hub_counts.union(non_hub_counts.select(*hub_counts.columns)).union(
        self_pair_corrections
    )
    return partial_counts.groupBy(*_CODE_COLUMNS).agg(
        F.sum("pairs").alias("chained_pairs")
    )


def _group_by_hub_set(
    edges: DataFrame, hubs: DataFrame, endpoint: str, code_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each node's class (a 128-bit hash of its hub set) and each class's size and hubs."""
    node_key = [f"{endpoint}_id", code_col]
    class_col = f"{endpoint}_class"
    hub_edges = lookup(edges, hubs, "id", "left_semi")
    hash_parts = [
        bit_xor(xxhash64(lit(part), "id")).alias(part) for part in ("high", "low")
    ]
    members = materialize(
        hub_edges.groupBy(*node_key).agg(struct(*hash_parts).alias(class_col))
    )
    representatives = members.groupBy(class_col, code_col).agg(
        F.min(node_key[0]).alias(node_key[0]), count("*").alias(f"{endpoint}_size")
    )
    return members, materialize(
        lookup(hub_edges, representatives, node_key).drop(node_key[0])
    )
