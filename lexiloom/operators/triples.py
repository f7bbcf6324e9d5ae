"""Select the semantic edges between known words and resolve them into named triples."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lexiloom import catalog
from lexiloom.execution.joins import fits_broadcast, lookup, lookup_endpoints
from lexiloom.execution.literals import literal_table
from lexiloom.execution.snapshots import materialize


@dataclass(frozen=True)
class Graph:
    """The unfiltered tables of a lexical graph, and the words that have a vector.

    ``nodes``: unique ``node_id``, ``node_name``, ``node_type``, ``weight``.
    ``edges``: ``edge_id``, ``source_id``, ``destination_id``, ``type_code``, ``weight``.
    ``relation_types``: unique ``type_code``, ``relation_name``.
    ``vocabulary``: unique ``word``.
    """

    nodes: DataFrame
    edges: DataFrame
    relation_types: DataFrame
    vocabulary: DataFrame


@dataclass(frozen=True)
class Selection:
    """Node and edge filters for a dataset. Thresholds are exclusive; ``None`` allows any weight."""

    edge_weight_above: float | None = catalog.ATTESTED_WEIGHT
    node_weight_above: float | None = None
    node_types: Sequence[int] = catalog.LEXICAL_NODE_TYPES
    relation_codes: Sequence[int] | None = catalog.SEMANTIC_CODES


def build_node_type_catalog(
    spark: SparkSession, types: Mapping[int, str] = catalog.NODE_TYPES
) -> DataFrame:
    """Return the node types as a ``(node_type, type_name)`` table."""
    return literal_table(spark, types.items(), "node_type bigint, type_name string")


def register_views(graph: Graph) -> None:
    """Register the unfiltered graph and the vocabulary as five temporary SQL views."""
    views = {
        "node_types_table": build_node_type_catalog(graph.nodes.sparkSession),
        "relation_types_table": graph.relation_types,
        "nodes_table": graph.nodes,
        "relation_table": graph.edges,
        "language_model_table": graph.vocabulary,
    }
    for name, table in views.items():
        table.createOrReplaceTempView(name)


def filter_edges_by_weight(
    edges: DataFrame, threshold: float | None = catalog.ATTESTED_WEIGHT
) -> DataFrame:
    """Keep the edges whose weight is strictly greater than ``threshold``."""
    return edges if threshold is None else edges.filter(col("weight") > threshold)


def filter_edges_by_type(
    edges: DataFrame, codes: Sequence[int] | None = catalog.SEMANTIC_CODES
) -> DataFrame:
    """Keep the edges with the listed relation codes."""
    return edges if codes is None else edges.filter(col("type_code").isin(*codes))


def filter_nodes_by_weight(
    nodes: DataFrame, threshold: float | None = catalog.HIGH_NODE_WEIGHT
) -> DataFrame:
    """Keep the nodes whose weight is strictly greater than ``threshold``."""
    return nodes if threshold is None else nodes.filter(col("weight") > threshold)


def filter_nodes_by_type(
    nodes: DataFrame, types: Sequence[int] = catalog.LEXICAL_NODE_TYPES
) -> DataFrame:
    """Keep the nodes of the listed types."""
    return nodes.filter(col("node_type").isin(*types))


def restrict_to_known_types(nodes: DataFrame, node_types: DataFrame) -> DataFrame:
    """Keep the nodes whose type is in the ``node_types`` catalog."""
    matched = lookup(nodes, node_types.select("node_type"), "node_type", "left_semi")
    return matched.select(*nodes.columns)


def restrict_to_vocabulary(nodes: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Keep the nodes whose name exactly matches a vocabulary word."""
    words = vocabulary.select(col("word").alias("node_name"))
    return lookup(nodes, words, "node_name", "left_semi").select(*nodes.columns)


def mark_vocabulary(nodes: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add an ``is_word`` flag, true if the node's name exactly matches a vocabulary word."""
    words = vocabulary.select(
        col("word").alias("node_name"), lit(True).alias("is_word")
    )
    return lookup(nodes, words, "node_name", "left").fillna({"is_word": False})


def resolve_endpoints(
    edges: DataFrame,
    nodes: DataFrame,
    extra_columns: Sequence[str] = (),
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add ``source_name`` and ``destination_name``, dropping edges with an unmatched endpoint.

    The node columns in ``extra_columns`` are added for both endpoints in the same way. If given,
    ``sample`` is used instead of ``edges`` to detect skewed join keys.
    """
    endpoints = nodes.select(
        col("node_id").alias("id"), col("node_name").alias("name"), *extra_columns
    )
    if not fits_broadcast(endpoints):
        # Size estimates ignore filters. Once materialized, the nodes may still fit in a broadcast.
        endpoints = materialize(endpoints)
    return lookup_endpoints(edges, endpoints, "id", sample=sample)


def resolve_relation_names(
    edges: DataFrame,
    relation_types: DataFrame,
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add ``relation_name``, dropping edges with an unknown code unless ``how`` is ``"left"``."""
    names = relation_types.select("type_code", "relation_name")
    return lookup(edges, names, "type_code", how, sample)


def filter_semantic_edges(
    edges: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Keep the edges with the selected codes and weights."""
    weight_filtered = filter_edges_by_weight(edges, selection.edge_weight_above)
    return filter_edges_by_type(weight_filtered, selection.relation_codes)


def word_nodes(graph: Graph, selection: Selection = Selection()) -> DataFrame:
    """Keep the nodes of the selected types and weights whose name has a word vector."""
    known_types = [code for code in selection.node_types if code in catalog.NODE_TYPES]
    type_filtered = filter_nodes_by_type(graph.nodes, known_types)
    weight_filtered = filter_nodes_by_weight(type_filtered, selection.node_weight_above)
    return restrict_to_vocabulary(weight_filtered, graph.vocabulary)


def resolve_triples(
    graph: Graph, selection: Selection = Selection(), extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per selected edge, with its source, destination and relation names.

    Both sides are filtered at scan time to reduce the data shuffled or broadcast by the joins.
    """
    edges = filter_semantic_edges(graph.edges, selection)
    with_endpoints = resolve_endpoints(
        edges, word_nodes(graph, selection), extra_columns
    )
    return resolve_relation_names(with_endpoints, graph.relation_types, sample=edges)
