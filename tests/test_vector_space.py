"""Test projection, clustering and nearest-neighbour search against NumPy."""

from collections import defaultdict

import numpy as np
import pytest

from lexiloom.execution.literals import literal_table
from lexiloom.models import neighbours, search
from lexiloom.models.clusters import cluster_words
from lexiloom.models.neighbours import find_nearest_neighbours
from lexiloom.models.search import SearchSettings
from lexiloom.models.word_index import best_targets, build_index
from lexiloom.sources.word_vectors import ingest_word_vectors
from tests.comparison import assert_matches_sql, assert_rows
from tests.costs import leaving_shuffles_under, measuring


def make_vectors_df(spark, vectors):
    rows = [(word, list(map(float, vector))) for word, vector in vectors.items()]
    return literal_table(spark, rows, "word string, vector array<double>")


def principal_axes(vectors):
    variances, axes = np.linalg.eigh(np.cov(np.array(list(vectors.values())).T))
    return variances[::-1], axes[:, ::-1][:, :20]


def assert_equal_up_to_signs(actual, expected):
    signs = np.sign((np.array(actual) * expected).sum(axis=0))
    np.testing.assert_allclose(actual, np.array(expected) * signs, atol=1e-8, rtol=0)


def validate_and_compute_recall(rows, vectors, k):
    """Validate neighbour ranks and cosine similarities, and return recall@k."""
    unit_vectors = {
        word: vector / np.linalg.norm(vector)
        for word, vector in vectors.items()
        if vector.any()
    }
    matrix = np.array(list(unit_vectors.values()))
    neighbours_by_word = defaultdict(list)
    hits = 0
    for row in sorted(rows, key=lambda row: (-row.cosine, row.neighbour)):
        neighbours_by_word[row.word].append(row)
    assert neighbours_by_word.keys() == unit_vectors.keys()
    effective_k = min(k, len(unit_vectors) - 1)
    for word, matches in neighbours_by_word.items():
        assert [row.rank for row in matches] == list(range(1, effective_k + 1))
        assert len({row.neighbour for row in matches} - {word}) == effective_k
        cosines = np.array(
            [unit_vectors[word] @ unit_vectors[row.neighbour] for row in matches]
        )
        np.testing.assert_allclose([row.cosine for row in matches], cosines, atol=1e-12)
        hits += (
            cosines >= np.sort(matrix @ unit_vectors[word])[-effective_k - 1] - 1e-12
        ).sum()
    return hits / (effective_k * len(unit_vectors))


@pytest.mark.parametrize("twin", [[0, 0], [3, 4]])
def test_fewer_distinct_vectors_than_clusters(spark, twin):
    clustered_df = cluster_words(
        make_vectors_df(spark, {"a": twin, "b": twin, "c": [1, 2]})
    )
    assert_rows(
        clustered_df.drop("cluster_id"), [("a", 2, 0.0), ("b", 2, 0.0), ("c", 1, 0.0)]
    )


def test_beam_widens_to_reach_target_recall_without_revisiting_cells(
    spark, monkeypatch
):
    visits_per_pass = []

    def record_visits(visits_df, *args):
        if dict(visits_df.dtypes)["cell"] == "string":
            visits_per_pass.append(visits_df.select("word", "cell").collect())
        return best_targets(visits_df, *args)

    monkeypatch.setattr(search, "best_targets", record_visits)
    noise = np.random.default_rng(1).normal(size=(1500, 24))
    vectors = {f"w{i}": vector for i, vector in enumerate(noise)}
    neighbours_df = find_nearest_neighbours(
        make_vectors_df(spark, vectors), SearchSettings(k=10, beam=8), leaf_size=40
    )
    assert validate_and_compute_recall(neighbours_df.collect(), vectors, 10) >= 0.85
    assert len(visits_per_pass) > 1 and len(set().union(*visits_per_pass)) == sum(
        map(len, visits_per_pass)
    )


def test_wide_search_keeps_shuffle_size_bounded(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_CELLS", 8, raising=False)
    noise = np.random.default_rng(1).normal(size=(4000, 100))
    vectors = {f"w{i}": vector for i, vector in enumerate(noise)}
    with leaving_shuffles_under(spark, noise.nbytes), measuring(spark) as metrics:
        rows = find_nearest_neighbours(make_vectors_df(spark, vectors)).collect()
    assert validate_and_compute_recall(rows, vectors, 10) >= 0.9
    assert metrics.shuffled < 25 * noise.nbytes


def test_fewer_words_than_neighbours(spark):
    vectors = {"a": [1, 0], "b": [2, 0], "c": [0, 1], "zero": [0, 0]}
    vectors = {word: np.array(vector) for word, vector in vectors.items()}
    assert (
        validate_and_compute_recall(
            find_nearest_neighbours(make_vectors_df(spark, vectors)).collect(),
            vectors,
            10,
        )
        == 1
    )


def test_index_cell_sizes_stay_bounded_with_duplicate_vectors(spark):
    points = np.random.default_rng(2).normal(size=(3000, 6))
    points[::3] = points[0]
    vectors_df = make_vectors_df(
        spark, {f"w{i}": point for i, point in enumerate(points)}
    )
    index = build_index(vectors_df, leaf_size=20, fan_out=12)
    sizes = [row["count"] for row in index.leaves.groupBy("cell").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 120 and len(index.levels) <= 4
