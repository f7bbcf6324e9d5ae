"""Test that the integrity report's task sizes stay bounded as the graph grows."""

import pytest

from lexiloom.execution import partitions
from lexiloom.execution.literals import literal_table
from lexiloom.graph import profile
from lexiloom.graph.profile import integrity_report
from lexiloom.sources.tables import SCHEMAS
from tests.comparison import assert_rows
from tests.costs import measuring


def test_task_count_scales_with_edge_count(spark, setting, monkeypatch):
    monkeypatch.setattr(partitions, "_MOST_TASK_BYTES", 256 * 1024, raising=False)
    nodes_df = spark.range(20_000).selectExpr("id AS node_id", "'word' AS node_name")
    edges_df = spark.range(20_000).selectExpr(
        "id AS edge_id",
        "id AS source_id",
        "id + 1 AS destination_id",
        "6L type_code",
        "1D weight",
    )
    types_df = literal_table(
        spark, [(6, "r_isa")], "type_code bigint, relation_name string"
    )
    with (
        setting("spark.sql.shuffle.partitions", "1"),
        setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"),
        measuring(spark) as metrics,
    ):
        rows = integrity_report(nodes_df, edges_df, types_df).collect()
    assert len(rows) == 9
    assert [row for row in rows if row.violations] == [
        ("missing_destination", 1, 20_000)
    ]
    assert metrics.task_rows < 6000


@pytest.fixture
def isa_only(spark):
    return literal_table(
        spark, [(6, "r_isa")], "type_code bigint, relation_name string"
    )


def test_edge_rows_are_shuffled_once(spark, isa_only):
    nodes_df = spark.range(500).selectExpr("id AS node_id", "'word' AS node_name")
    edges_df = spark.range(200_000, numPartitions=4).selectExpr(
        "id + 1 AS edge_id",
        "pmod(xxhash64(id), 500) AS source_id",
        "pmod(xxhash64(-id), 500) AS destination_id",
        "pmod(xxhash64(id, 1), 50) AS type_code",
        "1D AS weight",
    )
    with measuring(spark) as baseline:
        edges_df.repartition("source_id").write.format("noop").mode("append").save()
    with measuring(spark) as metrics:
        integrity_report(nodes_df, edges_df, isa_only).collect()
    assert metrics.shuffled < 1.4 * baseline.shuffled


@pytest.mark.parametrize("hub_rows", [0, 3, 100], ids=["all hubs", "one hub", "no hub"])
def test_handles_null_and_duplicate_rows(
    spark, isa_only, as_if_large, monkeypatch, hub_rows
):
    monkeypatch.setattr(profile, "_HUB_ROWS", hub_rows, raising=False)
    node_rows = [(1, "a"), (1, None), (2, ""), (3, None), (4, "alone"), (None, "no id")]
    parallel_edges = [
        (1, 1, 2, 6, 5),
        (1, 1, 2, 6, 5),
        (1, 1, 2, 6, 7),
        (1, 1, 2, 6, None),
    ]
    parallel_edges += [(None, 1, 2, 6, 5), (None, 1, 2, 6, 5)]
    other_edges = [
        (1, 3, 3, 9, 5),
        (2, 98, 99, 6, None),
        (2, 98, 99, 6, None),
        (3, 2, 99, 6, 5),
    ]
    nodes_df = literal_table(spark, node_rows, "node_id bigint, node_name string")
    edges_df = literal_table(
        spark, parallel_edges + other_edges + [(None,) * 5] * 2, SCHEMAS["graph_edges"]
    )
    expected = [
        ("repeated_edge_rows", 5, 12),
        ("missing_source", 1, 7),
        ("missing_destination", 2, 7),
        ("undeclared_relation", 2, 7),
        ("null_edge_weight", 3, 7),
        ("self_loop", 1, 7),
        ("parallel_edges", 2, 7),
        ("unnamed_node", 2, 5),
        ("unlinked_node", 1, 5),
    ]
    assert_rows(integrity_report(nodes_df, edges_df, isa_only), expected)
    empty_graph_report_df = integrity_report(
        nodes_df.limit(0), edges_df.limit(0), isa_only
    )
    assert_rows(empty_graph_report_df, [(name, 0, 0) for name, _, _ in expected])


@pytest.mark.parametrize(
    "edge, destination",
    [("id", "id"), ("id", "0L"), ("0L", "0L")],
    ids=["one source", "one link", "one edge"],
)
def test_hub_does_not_cause_partition_skew(
    spark, setting, monkeypatch, edge, destination
):
    monkeypatch.setattr(profile, "_HUB_ROWS", 1000)
    edges_df = spark.range(20_000).selectExpr(
        f"{edge} AS edge_id",
        "id DIV 20000 AS source_id",
        f"{destination} AS destination_id",
        "6L AS type_code",
        "1D AS weight",
    )
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert max(profile._edge_counts(edges_df).rdd.glom().map(len).collect()) < 5000
