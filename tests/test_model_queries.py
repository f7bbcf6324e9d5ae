"""Test held-out accuracy of the model queries on the stored tables, using full settings."""

from collections import Counter

import numpy as np
import pytest

from lexiloom.catalog import MODELLED_RELATIONS, SEMANTIC_RELATIONS
from lexiloom.queries import streams
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def earlier_fits():
    return {}


def count_labels(rows, relation):
    return Counter(row[f"{relation}_label"] for row in rows)


def f1(label_prediction_pairs):
    label_prediction_pairs = list(label_prediction_pairs)
    tp, fp, fn = (
        label_prediction_pairs.count(pair) for pair in ((1, 1), (0, 1), (1, 0))
    )
    return 2 * tp / (2 * tp + fp + fn)


def test_streaming_predictions_match_scores_and_meet_min_f1(spark, small_dir):
    rows = streams.stream_pair_scoring(spark, small_dir).collect()
    assert all(row.prediction == (row.score > 0.5) for row in rows)
    assert f1((row.label, row.prediction) for row in rows) >= 0.7


def min_hinge_loss(signed_features):
    """Minimise mean(max(0, 1 - signed_features @ w)) by iteratively reweighted least squares."""
    residuals = np.ones(len(signed_features))
    for _ in range(300):
        abs_residuals = np.maximum(np.abs(residuals), 1e-4)
        weighted = signed_features.T / abs_residuals
        residuals = (
            1
            - signed_features
            @ np.linalg.lstsq(
                weighted @ signed_features, weighted @ (1 + abs_residuals)
            )[0]
        )
    return np.maximum(residuals, 0).mean()


@pytest.mark.parametrize(
    "query, rows",
    [
        (streams.stream_pair_scoring, 0),
    ],
)
def test_handles_empty_input(spark, empty_dir, query, rows):
    assert len(query(spark, empty_dir).collect()) == rows
