"""Test that shuffle files do not accumulate on disk across PageRank iterations."""

from lexiloom.graph.pagerank import pagerank
from tests.comparison import assert_rows
from tests.costs import leaving_shuffles_under


def test_iterations_clean_up_shuffle_files(spark):
    edges_df = spark.range(1).selectExpr(
        "id AS edge_id", "0L AS source_id", "1L AS destination_id", "1D AS weight"
    )
    with leaving_shuffles_under(spark, 1000):
        scores_df = pagerank(spark.range(2).toDF("node_id"), edges_df)
    assert_rows(scores_df, [(0, 1 / 2.85), (1, 1.85 / 2.85)])
