"""Graph profiling: integrity checks, node degrees and relation type signatures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    nullif,
    posexplode,
    rank,
    row_number,
    struct,
)

from lexiloom.catalog import ENDPOINT_ID_COLUMNS, SEMANTIC_CODES
from lexiloom.execution.joins import is_hot_key, lookup, lookup_endpoints
from lexiloom.execution.partitions import limit_task_size
from lexiloom.execution.snapshots import materialize
from lexiloom.functions.columns import explode_rows, null_as_false, total
from lexiloom.operators.ranking import top_per_group
from lexiloom.operators.triples import (
    Graph,
    mark_vocabulary,
    build_node_type_catalog,
    resolve_relation_names,
    filter_semantic_edges,
)

# Bytes per edge across the two tables that an integrity report task holds at the same time.
_EDGE_BYTES = 192
# Sources with more edge rows than this (1/7 of such a task) are hot keys, spread across tasks.
_HUB_ROWS = 50_000
_EDGE_KEY = [*ENDPOINT_ID_COLUMNS, "type_code"]


def type_signatures(graph: Graph) -> DataFrame:
    """Count edges by relation code, source node type and destination node type."""
    node_types = build_node_type_catalog(graph.nodes.sparkSession)
    nodes = lookup(
        mark_vocabulary(graph.nodes, graph.vocabulary), node_types, "node_type", "left"
    )
    endpoints = nodes.selectExpr(
        "node_id AS id", "coalesce(type_name, 'unknown') AS type", "is_word"
    )
    is_vocabulary_edge = col("source_is_word") & col("destination_is_word")
    signature_cols = ["type_code", "source_type", "destination_type"]
    counts = (
        lookup_endpoints(
            graph.edges.select("type_code", *ENDPOINT_ID_COLUMNS),
            materialize(endpoints),
            "id",
        )
        .groupBy(*signature_cols)
        .agg(
            count("*").alias("edges"),
            count_if(is_vocabulary_edge).alias("vocabulary_edges"),
        )
    )
    return resolve_relation_names(counts, graph.relation_types, "left").select(
        *signature_cols, "relation_name", "edges", "vocabulary_edges"
    )


def integrity_report(
    nodes: DataFrame, edges: DataFrame, relation_types: DataFrame
) -> DataFrame:
    """Run nine structural integrity checks and return ``(check_name, violations, checked)``.

    Edge and link counts are unioned with the node table and aggregated per node, which avoids
    joining edge rows to nodes.
    The report is materialized eagerly, with a task count that scales with the number of edges.
    """
    endpoints = resolve_relation_names(
        _edge_counts(edges), relation_types, "left", edges
    ).select("*", posexplode(array(*ENDPOINT_ID_COLUMNS)).alias("end", "node_id"))
    node_flags = nodes.select(
        "node_id", null_as_false(col("node_name") != "").alias("has_name")
    )
    is_outgoing = col("end") == 0
    is_incoming = col("end") == 1
    per_node = (
        endpoints.unionByName(node_flags, allowMissingColumns=True)
        .groupBy("node_id")
        .agg(
            F.max("has_name").alias("has_name"),
            total("edges", is_outgoing).alias("leaving"),
            total("edges", is_incoming).alias("entering"),
            total("rows", is_outgoing).alias("rows"),
            total("links", is_outgoing).alias("links"),
            total("unweighted", is_outgoing).alias("unweighted"),
            total("edges", is_outgoing & isnull("relation_name")).alias("undeclared"),
            total("edges", is_outgoing & F.expr("source_id = destination_id")).alias(
                "loops"
            ),
        )
    )
    is_missing_node = isnull("has_name")
    row_count = total("rows")
    edge_count = total("leaving")
    node_count = count("has_name")
    checks = {
        "repeated_edge_rows": (row_count - edge_count, row_count),
        "missing_source": (total("leaving", is_missing_node), edge_count),
        "missing_destination": (total("entering", is_missing_node), edge_count),
        "undeclared_relation": (total("undeclared"), edge_count),
        "null_edge_weight": (total("unweighted"), edge_count),
        "self_loop": (total("loops"), edge_count),
        "parallel_edges": (edge_count - total("links"), edge_count),
        "unnamed_node": (count_if(~col("has_name")), node_count),
        "unlinked_node": (count_if(F.expr("leaving + entering = 0")), node_count),
    }
    check_structs = [
        struct(
            lit(name).alias("check_name"),
            violations.alias("violations"),
            checked.alias("checked"),
        )
        for name, (violations, checked) in checks.items()
    ]
    report = per_node.agg(array(*check_structs).alias("report")).select(
        inline("report")
    )
    with limit_task_size(edges, edges.count() * _EDGE_BYTES):
        return materialize(report)


def _edge_counts(edges: DataFrame) -> DataFrame:
    """Return partial ``rows``, ``edges``, ``unweighted`` and ``links`` counts to sum per link.

    A single shuffle by source and a sort make duplicate rows and parallel edges adjacent, so only
    the first row of each edge or link counts toward it. Hot source keys would skew those
    partitions, so their rows are aggregated by edge and then by link instead.
    """
    edge_rows = edges.select("edge_id", *_EDGE_KEY, isnull("weight").alias("no_weight"))
    is_hot_source = is_hot_key(edges, "source_id", _HUB_ROWS)
    link_window = Window.partitionBy(*_EDGE_KEY).orderBy("edge_id", "no_weight")
    regular_counts = (
        edge_rows.filter(~is_hot_source)
        .repartition("source_id")
        .withColumns(
            {
                "place": row_number().over(link_window),
                "first_copy": rank().over(link_window),
            }
        )
        .selectExpr(
            *_EDGE_KEY,
            "1 AS rows",
            "int(place = first_copy) AS edges",
            "int(place = first_copy AND no_weight) AS unweighted",
            "int(place = 1) AS links",
        )
    )
    hot_key_counts = (
        edge_rows.filter(is_hot_source)
        .groupBy(*edge_rows.columns)
        .agg(count("*").alias("rows"))
        .groupBy(*_EDGE_KEY)
        .agg(
            F.sum("rows").alias("rows"),
            count("*").alias("edges"),
            count_if("no_weight").alias("unweighted"),
            lit(1).alias("links"),
        )
    )
    return regular_counts.unionByName(hot_key_counts)


def node_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute per-node degree metrics over attested semantic edges, counting each edge id once."""
    source, destination = map(col, ENDPOINT_ID_COLUMNS)
    # A bitmask with one bit per semantic code counts distinct relations without another pass.
    bit_index = array_position(lit(list(SEMANTIC_CODES)), col("type_code")).cast("int")
    distinct_edges = (
        filter_semantic_edges(edges)
        .select("edge_id", *ENDPOINT_ID_COLUMNS, "type_code", "weight")
        .distinct()
    )
    endpoints = distinct_edges.select(
        "weight",
        call_function("shiftleft", lit(1), bit_index).alias("relation_bit"),
        explode_rows(
            [
                {"node_id": source, "other_id": destination, "enters": False},
                {"node_id": destination, "other_id": source, "enters": True},
            ]
        ),
    )
    metrics = {
        "out_edges": count_if(~col("enters")),
        "in_edges": count_if("enters"),
        "neighbours": count_distinct(nullif("other_id", "node_id")),
        "relations": bit_count(bit_or("relation_bit")).cast("bigint"),
        "in_weight": total("weight", col("enters")),
    }
    degrees = endpoints.groupBy("node_id").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    node_profiles = nodes.select("node_id", "node_name").join(
        degrees, "node_id", "left"
    )
    return node_profiles.fillna(0, subset=list(metrics))


def strongest_neighbours(triples: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` destinations by weight for each source word and relation."""
    group_cols = ["source_name", "relation_name"]
    max_weights = triples.groupBy(*group_cols, "destination_name").agg(
        F.max("weight").alias("weight")
    )
    ranked = top_per_group(
        max_weights, group_cols, [desc("weight"), "destination_name"], k
    )
    return ranked.select(*group_cols, "rank", "destination_name", "weight")
