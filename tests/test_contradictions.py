"""Check that contradictions are detected without joining node names to non-conflicting edges."""

from contextlib import nullcontext

import pytest

from lexiloom.execution.literals import literal_table
from lexiloom.graph import curation
from lexiloom.graph.curation import find_contradicting_edges
from lexiloom.sources.tables import SCHEMAS
from tests.comparison import assert_rows
from tests.costs import measuring
from tests.settings import large_input_paths

NODES = [(1, "a"), (2, "b"), (3, "c"), (4, "c"), (5, "d"), (6, "d"), (7, None), (8, "")]
NODES += [
    (None, "b"),
    (9, "twice"),
    (9, "twice"),
    (10, "e"),
    (10, "f"),
    (11, "f"),
    (12, "g"),
]

# Each case holds input edges as (id, source, destination, code, weight) and the expected rows.
CASES = {
    "copies count once, unequal rows of one id do not": (
        [(1, 1, 2, 6, 30), (1, 1, 2, 6, 30), (1, 1, 2, 6, 40), (None, 1, 2, 6, -5)],
        [("a", "b", 6, 2, 1, 40, -5, True)],
    ),
    "a shared name at either end, or at both": (
        [(2, 3, 1, 6, 30), (3, 4, 1, 6, -1), (4, 1, 5, 6, 30), (5, 1, 6, 6, -2)]
        + [(6, 3, 5, 9, 30), (7, 4, 6, 9, -3), (8, 4, 5, 9, 50)],
        [("c", "a", 6, 1, 1, 30, -1, False), ("a", "d", 6, 1, 1, 30, -2, False)]
        + [("c", "d", 9, 2, 1, 50, -3, False)],
    ),
    "a node listed twice, and one listed under two names": (
        [(9, 9, 1, 6, 30), (10, 9, 1, 6, -1)]
        + [(11, 10, 1, 6, 30), (12, 10, 1, 6, -1), (13, 11, 1, 6, 60)],
        [("twice", "a", 6, 2, 2, 30, -1, True)]
        + [("e", "a", 6, 1, 1, 30, -1, True), ("f", "a", 6, 2, 1, 60, -1, True)],
    ),
    "an end that is unnamed, unlisted or null": (
        [
            (14, 1, node_id, 6, weight)
            for node_id in (7, 8, 99, None)
            for weight in (30, -1)
        ]
        + [
            (15, node_id, 1, 6, weight)
            for node_id in (7, 8, 99, None)
            for weight in (30, -1)
        ],
        [],
    ),
    "a denial that nothing of its code and direction asserts": (
        [
            (16, 1, 12, 6, -1),
            (17, 1, 12, 6, 24),
            (18, 1, 12, 6, None),
            (19, 12, 1, 6, 30),
        ]
        + [(20, 1, 12, 9, 30), (21, 1, 12, None, 30)],
        [],
    ),
}
EXPECTED_CONTRADICTIONS = [row for _, rows in CASES.values() for row in rows]


@pytest.fixture
def graph(spark):
    edges = [edge for rows, _ in CASES.values() for edge in rows]
    nodes = literal_table(spark, NODES, "node_id bigint, node_name string")
    return nodes, literal_table(spark, edges, SCHEMAS["graph_edges"])


@pytest.mark.parametrize(
    "paths", [nullcontext, large_input_paths], ids=["small", "large"]
)
def test_handles_nulls_duplicates_and_shared_names(spark, graph, paths):
    with paths(spark):
        assert_rows(find_contradicting_edges(*graph), EXPECTED_CONTRADICTIONS)


def test_empty_tables(graph):
    nodes, edges = graph
    assert_rows(find_contradicting_edges(nodes.limit(0), edges), [])
    assert_rows(find_contradicting_edges(nodes, edges.limit(0)), [])


def test_hash_collisions_do_not_merge_names(graph, monkeypatch):
    def assign_constant_hash(nodes):
        return nodes.selectExpr("node_id", "0L AS name_hash")

    monkeypatch.setattr(curation, "_homonyms", assign_constant_hash, raising=False)
    assert_rows(find_contradicting_edges(*graph), EXPECTED_CONTRADICTIONS)


def test_non_conflicting_edges_are_shuffled_once(spark, setting):
    nodes = spark.range(2000).selectExpr(
        "id AS node_id", "md5(string(id)) AS node_name"
    )
    edges = spark.range(100_000).selectExpr(
        "id AS edge_id",
        "if(id < 2, 0, pmod(xxhash64(id), 1999) + 1) AS source_id",
        "if(id < 2, 0, pmod(xxhash64(-id), 2000)) AS destination_id",
        "6L AS type_code",
        "if(id = 0, -1D, 30D) AS weight",
    )
    with measuring(spark) as baseline:
        edges.repartition("source_id").write.format("noop").mode("append").save()
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"), measuring(
        spark
    ) as metrics:
        rows = find_contradicting_edges(nodes, edges).collect()
    assert [row[2:] for row in rows] == [(6, 1, 1, 30, -1, True)]
    assert metrics.shuffled < 1.5 * baseline.shuffled
