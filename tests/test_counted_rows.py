"""Test training on pre-aggregated rows with a duplicate count column."""

import pytest

from lexiloom.execution.snapshots import materialize
from lexiloom.models import classifiers
from lexiloom.models.learners import NO_SAMPLING_CONFIG, BoostedTrees, RandomForest
from tests.costs import measuring


@pytest.mark.parametrize(
    "learner", [BoostedTrees(2, 2), RandomForest(2, 2)], ids=["GBT", "RF"]
)
def test_aggregated_and_exploded_rows_produce_same_model(spark, monkeypatch, learner):
    monkeypatch.setattr(classifiers, "_SMALL_PARTITION_ROWS", 5000)
    features_expr = "transform(sequence(1, 30), i -> sin(i * (id % 12000))) AS features"
    df = spark.range(13_000).selectExpr(features_expr, "1 + id % 2 AS copies")
    aggregated = materialize(
        df.selectExpr("*", "int(features[0] > features[7]) AS r_label")
    )
    exploded = aggregated.selectExpr("*", "explode(sequence(1, copies))")
    with measuring(spark) as baseline:
        (expected,) = classifiers.fit_classifiers(
            exploded, ["r"], [learner], NO_SAMPLING_CONFIG
        )
    with measuring(spark) as metrics:
        (actual,) = classifiers.fit_classifiers(
            aggregated, ["r"], [learner], NO_SAMPLING_CONFIG, "copies"
        )
    assert (actual.train_rows, actual.positives) == (19_500, expected.positives)
    actual_trees, expected_trees = (
        clf.model.toDebugString.splitlines()[1:] for clf in (actual, expected)
    )
    assert actual_trees == expected_trees
    if isinstance(learner, BoostedTrees):
        # MLlib's internal shuffles match in both fits; pre-aggregation saves one feature shuffle.
        assert baseline.shuffled - metrics.shuffled > 0.9 * 12_000 * 30 * 8
