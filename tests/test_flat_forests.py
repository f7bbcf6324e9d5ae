"""Test that forests too large to serialize together are evaluated as arrays and match MLlib."""

import numpy as np
import pytest
from pyspark.sql.functions import transform

from lexiloom.execution.literals import literal_table
from lexiloom.models import classifiers
from lexiloom.models.classifiers import fit_classifiers, with_predictions, with_scores
from lexiloom.models.learners import RandomForest
from tests.plans import watching_writes

RELATIONS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def examples(spark):
    # Discrete features repeat with conflicting labels, producing impure leaves and tied votes.
    rng = np.random.default_rng(7)
    features = rng.integers(4, size=(600, 4)).astype(float)
    labels = (features[:, :3] + rng.normal(size=(600, 3)) > 1.5).astype(int)
    rows = [
        (
            "test" if i % 3 else "train",
            f"s{i % 40}",
            f"d{i % 7}",
            row_features,
            *row_labels,
        )
        for i, (row_features, row_labels) in enumerate(
            zip(features.tolist(), labels.tolist())
        )
    ]
    schema = """split string, source_name string, destination_name string, features array<double>,
                a_label int, b_label int, c_label int"""
    return literal_table(spark, rows, schema)


@pytest.fixture(scope="module")
def forests(examples):
    return fit_classifiers(
        examples.filter("split = 'train'"), RELATIONS, [RandomForest(6, 9)]
    )


@pytest.mark.parametrize("apply", [with_predictions, with_scores])
def test_large_forests_run_in_one_pass_and_match_mllib(
    examples, forests, monkeypatch, apply
):
    # Midpoints between training values fall exactly on the split thresholds.
    midpoints_df = examples.withColumn(
        "features", transform("features", lambda x: x + 0.5)
    )
    input_df = examples.union(midpoints_df)
    written_dfs = []
    expected = apply(input_df, forests).collect()
    monkeypatch.setattr(
        classifiers, "_NODES_PER_PASS", max(forest.nodes for forest in forests)
    )
    with watching_writes(written_dfs.append):
        assert apply(input_df, forests).collect() == expected
    assert not written_dfs
