"""Find edges for curator review: missing inverses, contradictions and inherited relations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from lexiloom import catalog
from lexiloom.catalog import ENDPOINT_ID_COLUMNS, ENDPOINTS, ISA_CODE, PAIR_COLUMNS
from lexiloom.execution.joins import Keys, LookupJoin, expand
from lexiloom.execution.snapshots import materialize
from lexiloom.functions.columns import explode_rows, null_as_false
from lexiloom.operators.triples import (
    Selection,
    filter_edges_by_type,
    resolve_endpoints,
    filter_semantic_edges,
)

_EDGE_KEY = [*ENDPOINT_ID_COLUMNS, "type_code"]


def find_inverse_relation_gaps(
    edges: DataFrame,
    inverse_pairs: Sequence[tuple[int, int]] = catalog.INVERSE_CODES,
    reliable_above: float = catalog.RELIABLE_WEIGHT,
) -> DataFrame:
    """Find reliable edges whose inverse (endpoints swapped, inverse code) is absent, denied or weak.

    An edge and its inverse share a grouping key, so a single aggregation replaces a self-join.
    """
    source, destination, code = map(col, _EDGE_KEY)
    symmetric_pairs = [*inverse_pairs, *[pair[::-1] for pair in inverse_pairs]]
    inverse_code = create_map(
        *[lit(c).cast("bigint") for pair in symmetric_pairs for c in pair]
    )[code]
    edge_key = struct(*_EDGE_KEY)
    inverse_key = struct(
        *[
            v.alias(name)
            for v, name in zip((destination, source, inverse_code), _EDGE_KEY)
        ]
    )
    is_forward = code.isin(*[first for first, _ in inverse_pairs])
    paired_weights = (
        filter_edges_by_type(edges, [first for first, _ in symmetric_pairs])
        .filter(source != destination)
        .select(
            when(is_forward, edge_key).otherwise(inverse_key).alias("key"),
            "weight",
            is_forward.alias("fw"),
        )
        .groupBy(*[col("key")[column].alias(column) for column in _EDGE_KEY])
        .agg(
            F.max(when(col("fw"), col("weight"))).alias("there"),
            F.max(when(~col("fw"), col("weight"))).alias("back"),
        )
    )
    forward_weight = col("there")
    backward_weight = col("back")
    both_directions = explode_rows(
        [
            {
                "link": edge_key,
                "weight": forward_weight,
                "mirror_weight": backward_weight,
            },
            {
                "link": inverse_key,
                "weight": backward_weight,
                "mirror_weight": forward_weight,
            },
        ]
    )
    mirror_weight = col("mirror_weight")
    gaps = (
        paired_weights.select(both_directions)
        .filter(
            (col("weight") > reliable_above)
            & ~null_as_false(mirror_weight > reliable_above)
        )
        .select("link.*", "weight", "mirror_weight")
    )
    status = (
        when(mirror_weight.isNull(), "absent")
        .when(mirror_weight < 0, "denied")
        .otherwise("weak")
    )
    return gaps.select(
        *_EDGE_KEY,
        "weight",
        inverse_code.alias("inverse_code"),
        "mirror_weight",
        status.alias("status"),
    )


def find_contradicting_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the name pairs for which a semantic relation is both asserted and denied.

    ``same_nodes`` is false when the conflict only arises because different nodes share a name.
    Edges that cannot conflict are filtered out before aggregation and name resolution.
    """
    is_asserted = col("weight") > catalog.ATTESTED_WEIGHT
    is_denied = col("weight") < 0
    signed_edges = filter_edges_by_type(edges).filter(is_asserted | is_denied)
    named_nodes = nodes.filter(col("node_name") != "")
    candidates = _find_conflict_candidates(
        named_nodes, signed_edges.select("edge_id", *_EDGE_KEY, "weight"), is_denied
    )
    edge_stats = (
        candidates.distinct()
        .groupBy(*_EDGE_KEY)
        .agg(
            count_if(is_asserted).alias("asserting"),
            count_if(is_denied).alias("denying"),
            F.max("weight").alias("max_weight"),
            F.min("weight").alias("min_weight"),
        )
    )
    has_conflict = (col("asserting") > 0) & (col("denying") > 0)
    return (
        resolve_endpoints(edge_stats, named_nodes, sample=candidates)
        .groupBy(*PAIR_COLUMNS, "type_code")
        .agg(
            F.sum("asserting").alias("asserting"),
            F.sum("denying").alias("denying"),
            F.max("max_weight").alias("max_weight"),
            F.min("min_weight").alias("min_weight"),
            bool_or(has_conflict).alias("same_nodes"),
        )
        .filter(has_conflict)
    )


def _find_conflict_candidates(
    nodes: DataFrame, signed_edges: DataFrame, is_denied: Column
) -> DataFrame:
    """Materialize the edges whose claim (name pair and relation) is both asserted and denied.

    To avoid shuffling strings, shared names are keyed by hash and unique names by node id. Hash
    collisions can only cause false positives, so the caller must still compare the names.
    """
    homonyms = materialize(_homonyms(nodes))
    denied_edges = materialize(signed_edges.filter(is_denied).select(*_EDGE_KEY))
    candidates = signed_edges
    for endpoint in ENDPOINTS:
        denied_endpoints = _negated_endpoints(denied_edges, homonyms, endpoint)
        candidates = materialize(
            _shuffled_lookup(
                candidates, denied_endpoints, [f"{endpoint}_id", "type_code"]
            )
        )
    name_keys = [
        coalesce(f"{endpoint}_hash", f"{endpoint}_id") for endpoint in ENDPOINTS
    ]
    claims = candidates.select(
        *signed_edges.columns, xxhash64(*name_keys, "type_code").alias("claim")
    )
    has_conflict = (bool_or(is_denied) & bool_or(~is_denied)).alias("disputed")
    conflicting_claims = materialize(
        claims.groupBy("claim").agg(has_conflict).filter("disputed")
    )
    return materialize(
        _shuffled_lookup(claims, conflicting_claims, "claim", "left_semi").drop("claim")
    )


def _homonyms(nodes: DataFrame) -> DataFrame:
    """Return ``node_id`` and ``name_hash`` for nodes with a duplicate name hash."""
    hashed_nodes = nodes.select("node_id", xxhash64("node_name").alias("name_hash"))
    duplicate_hashes = materialize(
        hashed_nodes.groupBy("name_hash").count().filter("count > 1")
    )
    return _shuffled_lookup(hashed_nodes, duplicate_hashes, "name_hash", "left_semi")


def _negated_endpoints(
    denied_edges: DataFrame, homonyms: DataFrame, endpoint: str
) -> DataFrame:
    """Return, per relation, the nodes whose name appears at the given endpoint of a denied edge.

    The name hash is set for homonyms and null for all other nodes.
    """
    id_col = f"{endpoint}_id"
    hash_col = f"{endpoint}_hash"
    homonym_nodes = homonyms.select(
        col("node_id").alias(id_col), col("name_hash").alias(hash_col)
    )
    denied_endpoints = _shuffled_lookup(
        denied_edges.select(id_col, "type_code"), homonym_nodes, id_col, "left"
    )
    non_homonym_id = when(isnull(hash_col), col(id_col)).alias(id_col)
    name_keys = materialize(
        denied_endpoints.select(non_homonym_id, hash_col, "type_code").distinct()
    )
    matched_homonyms = _shuffled_lookup(homonym_nodes, name_keys.drop(id_col), hash_col)
    return name_keys.filter(isnull(hash_col)).unionByName(matched_homonyms)


def _shuffled_lookup(
    facts: DataFrame, lookup_table: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join a lookup table without broadcasting it, since its size grows with the graph."""
    return LookupJoin(facts, lookup_table, on, grows=True).join(lookup_table, how)


def infer_inherited_relations(
    edges: DataFrame,
    relation_codes: Sequence[int] = catalog.INHERITED_CODES,
    reliable_above: float = catalog.RELIABLE_WEIGHT,
) -> DataFrame:
    """Infer edges from each node's direct hypernyms, excluding edges that exist at any weight.

    A path's strength is the lower of its two edge weights. Each result reports its strongest path,
    with that path's hypernym in ``via_id``.
    """
    reliable_edges = filter_semantic_edges(
        edges, Selection(reliable_above, relation_codes=[ISA_CODE, *relation_codes])
    )
    distinct_edges = materialize(
        reliable_edges.filter("source_id != destination_id")
        .groupBy(*_EDGE_KEY)
        .max("weight")
    )
    isa_edges = filter_edges_by_type(distinct_edges, [ISA_CODE]).drop("type_code")
    inheritable_edges = filter_edges_by_type(distinct_edges, relation_codes)
    paths = expand(
        isa_edges.toDF("source_id", "via_id", "isa_weight"),
        inheritable_edges.toDF("via_id", "destination_id", "type_code", "fact_weight"),
        "via_id",
    )
    # Negate the strength so that min() picks the strongest path and breaks ties by lowest id.
    sort_key = struct((-least("isa_weight", "fact_weight")).alias("negated"), "via_id")
    candidates = (
        paths.filter("source_id != destination_id")
        .groupBy(*_EDGE_KEY)
        .agg(count("*").alias("supporters"), F.min(sort_key).alias("best"))
    )
    existing_edges = (
        filter_edges_by_type(edges, relation_codes).select(*_EDGE_KEY).distinct()
    )
    return candidates.join(existing_edges, _EDGE_KEY, "left_anti").select(
        *_EDGE_KEY,
        "supporters",
        (-col("best.negated")).alias("strength"),
        "best.via_id",
    )
