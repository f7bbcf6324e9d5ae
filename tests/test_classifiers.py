"""Test classifier training, evaluation and inference on synthetic data with known labels."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id
from lexiloom.execution.folders import get_shared_dir
from lexiloom.execution.literals import literal_table
from lexiloom.execution.snapshots import checkpointed
from lexiloom.models import classifiers
from lexiloom.models.classifiers import (
    fit_classifiers,
    load_classifiers,
    save_classifiers,
    train_and_test,
    with_predictions,
    with_scores,
)
from lexiloom.models.learners import (
    BoostedTrees,
    DecisionTree,
    TrainingConfig,
    LinearSvm,
    RandomForest,
)
from lexiloom.models.pair_forest import unpack_forest
from lexiloom.operators.features import build_valid_examples
from tests.comparison import assert_rows

WORD_VECTORS = {
    f"w{i}": vector
    for i, vector in enumerate(np.random.default_rng(4).normal(size=(150, 2)))
}
# "clean" is separable, "noisy" is not, and the other three have fewer than two classes.
RELATIONS = ["clean", "noisy", "never", "always", "unknown"]
LEARNERS = [RandomForest(12, 6), DecisionTree(6), LinearSvm(40), BoostedTrees(4, 3)]


@pytest.fixture(scope="module")
def examples(spark):
    rng, rows = np.random.default_rng(5), []
    for row_no in range(900):
        source, destination = (
            f"w{i}" for i in rng.integers(min(40 + row_no // 7, 150), size=2)
        )
        x = WORD_VECTORS[source]
        y = WORD_VECTORS[destination]
        clean = "?" if abs(x[0]) < 0.2 else str(2 * int(x[0] > 0))
        noisy = str(int(x[1] + y[1] + rng.normal(scale=0.4) > 0.5))
        split = "test" if row_no >= 650 else "train"
        vectors = x.tolist(), (y.tolist() if row_no % 50 else [float("nan"), 0.0])
        rows.append(
            (row_no, split, source, destination, clean, noisy, "0", "1", None, *vectors)
        )
    labels = ", ".join(f"{relation} string" for relation in RELATIONS)
    schema = f"""row_no bigint, split string, source_name string, destination_name string, {labels},
                 source_features array<double>, destination_features array<double>"""
    return build_valid_examples(
        literal_table(spark, rows + rows[1:2] * 30, schema), RELATIONS, width=2
    )


@pytest.fixture(scope="module")
def train(examples):
    return train_and_test(examples)[0]


@pytest.fixture(scope="module")
def held_out(examples):
    return train_and_test(examples)[1]


@pytest.fixture(scope="module")
def fitted(train):
    return {
        (clf.relation, clf.code): clf
        for clf in fit_classifiers(train, RELATIONS, LEARNERS)
    }


def get_classifiers_by_code(fitted, code):
    return [fitted[relation, code] for relation in RELATIONS]


def confusion_counts(rows, classifier):
    outcomes = [
        (row[f"{classifier.relation}_label"], row[classifier.prediction_column])
        for row in rows
    ]
    return [outcomes.count(outcome) for outcome in ((1, 1), (0, 1), (1, 0), (0, 0))]


def test_all_learners_fit_separable_data_and_predict_constant_for_single_class(
    held_out, fitted
):
    rows = with_predictions(held_out, list(fitted.values())).collect()
    for code in (learner.code for learner in LEARNERS):
        tp, fp, fn, tn = confusion_counts(rows, fitted["clean", code])
        assert (tp + tn) / (tp + fp + fn + tn) >= 0.95
        for relation, constant in (("never", 0.0), ("always", 1.0), ("unknown", 0.0)):
            assert {row[f"{relation}_{code}_pred"] for row in rows} == {constant}


def test_seeded_forest_is_independent_of_row_order(train, fitted):
    shuffled = train.repartition(5).sortWithinPartitions(desc("row_no"))
    refitted_model = fit_classifiers(shuffled, RELATIONS, LEARNERS[:1])[1].model
    assert (
        refitted_model.featureImportances
        == fitted["noisy", "RF"].model.featureImportances
    )


def test_duplicate_rows_add_training_weight(spark):
    rows = (
        [([1.0], 1)] * 5 + [([1.0], 0)] * 2 + [([-1.0], 0)] * 3 + [([-1.0], None)] * 9
    )
    examples = literal_table(spark, rows, "features array<double>, r_label int")
    (tree,) = fit_classifiers(examples, ["r"], [DecisionTree()])
    assert (tree.train_rows, tree.positives) == (10, 5)
    assert with_scores(examples, [tree]).first().r_DT_score == pytest.approx(5 / 7)


def test_forest_bootstraps_duplicate_rows_independently(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "_SMALL_PARTITION_ROWS", 300)
    rows = [([0.0], 1)] * 1000 + [([float(x)], 0) for x in range(-10, 11)]
    examples = literal_table(spark, rows, "features array<double>, r_label int")
    partition_counts = []

    def record_partition_counts(df):
        partition_counts.extend(
            df.filter("label_0 = 1").groupBy(spark_partition_id()).count().collect()
        )
        return checkpointed(df)

    monkeypatch.setattr(classifiers, "checkpointed", record_partition_counts)
    (forest,) = fit_classifiers(examples, ["r"], [RandomForest()])
    assert with_scores(examples, [forest]).first().r_RF_score > 0.95
    assert [count for _, count in partition_counts] == [250] * 4


def test_tree_params_are_independent_of_training_set_size(spark, train):
    padding_columns = lit(train.first().features).alias("features"), lit(0).alias(
        "noisy_label"
    )
    base = train.select("features", "noisy_label")
    models = []
    for size in (500_000, 500_001):
        padded = base.union(spark.range(size - train.count()).select(*padding_columns))
        (tree,) = fit_classifiers(
            padded, ["noisy"], [DecisionTree()], TrainingConfig(max_train_rows=0)
        )
        assert tree.train_rows == size and tree.model.getMinWeightFractionPerNode() == 0
        models.append(
            ({p.name: v for p, v in tree.model.extractParamMap().items()}, tree.nodes)
        )
    assert models[0] == models[1]


def test_max_train_rows_samples_all_partitions_and_scores_every_row(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "_SMALL_PARTITION_ROWS", 300)
    # The positive examples come last, and a third of all rows duplicate one negative example.
    examples = spark.range(0, 30_000, 1, 6).selectExpr(
        "array(double(greatest(id, 10000))) AS features", "int(id >= 22500) AS r_label"
    )
    config = TrainingConfig(max_train_rows=2000, concurrent_fits=2)
    first, second = (
        fit_classifiers(examples, ["r"], LEARNERS[:2], config) for _ in range(2)
    )
    assert 1800 < first[0].train_rows == second[0].train_rows < 2200
    assert first[0].positives / first[0].train_rows == pytest.approx(0.25, abs=0.04)
    correct = with_predictions(examples, first).filter(
        "r_RF_pred = r_label AND r_DT_pred = r_label"
    )
    assert correct.count() > 29_000


def test_training_cleans_up_temporary_files(spark, train):
    def list_part_files():
        return {
            path for path in Path(urlparse(get_shared_dir(spark)).path).rglob("part-*")
        }

    files_before = list_part_files()
    fit_classifiers(train, ["clean"], LEARNERS[:2])
    assert list_part_files() <= files_before


def test_multi_pass_predictions_match_single_pass(held_out, fitted, monkeypatch):
    noisy_classifiers = [fitted["noisy", learner.code] for learner in LEARNERS]
    single_pass = with_predictions(held_out, noisy_classifiers).collect()
    monkeypatch.setattr(classifiers, "_NODES_PER_PASS", 10)
    multi_pass = with_predictions(held_out, noisy_classifiers)
    assert multi_pass.inputFiles()
    assert_rows(multi_pass, single_pass)


def test_save_load_round_trip_preserves_predictions(spark, held_out, fitted, output):
    selected = [clf for clf in fitted.values() if clf.relation in ("noisy", "always")]
    save_classifiers(spark, selected, output)
    loaded = load_classifiers(spark, output)
    assert_rows(
        with_predictions(held_out, loaded),
        with_predictions(held_out, selected).collect(),
    )


@pytest.fixture(scope="module")
def all_pair_scores(spark, fitted):
    """Return the reference MLlib score for every ordered pair of words."""
    rows = [
        (a, b, [*map(float, x), *map(float, y)])
        for a, x in WORD_VECTORS.items()
        for b, y in WORD_VECTORS.items()
    ]
    pairs = literal_table(spark, rows, "a string, b string, features array<double>")
    scored = with_scores(pairs, [fitted["noisy", "RF"]]).drop("features")
    return {(a, b): score for a, b, score in scored.collect()}


def test_block_scores_match_mllib(spark, fitted, all_pair_scores):
    vectors = np.array(list(WORD_VECTORS.values()))
    scores = unpack_forest(spark, fitted["noisy", "RF"].model).scores(vectors, vectors)
    expected = [[all_pair_scores[a, b] for b in WORD_VECTORS] for a in WORD_VECTORS]
    np.testing.assert_allclose(scores, expected, atol=1e-12)


@pytest.mark.parametrize(
    "other", [[1.0, 2.0], [0.0, 0.0]], ids=["equal features", "separable"]
)
def test_training_succeeds_with_two_rows(spark, other):
    rows = [([1.0, 2.0], 1), (other, 0)]
    examples = literal_table(spark, rows, "features array<double>, r_label int")
    forest, *other_classifiers = fit_classifiers(
        examples, ["r"], [RandomForest(), *LEARNERS[1:]]
    )
    assert set(with_predictions(examples, other_classifiers).first()[2:]) <= {0.0, 1.0}
    score = unpack_forest(spark, forest.model).scores(
        np.array([[1.0]]), np.array([[2.0]])
    )
    assert score[0, 0] == pytest.approx(
        with_scores(examples, [forest]).first().r_RF_score
    )


def test_upper_bound_pruning_skips_most_pairs_and_preserves_top_k(spark, fitted):
    forest = unpack_forest(spark, fitted["noisy", "RF"].model)
    vectors = np.random.default_rng(6).normal(size=(999, 2))
    exact = forest.scores(vectors, vectors)
    pruned = forest.contenders(
        vectors, vectors, np.ones(exact.shape, bool), np.full((999, 5), -1.0)
    )
    np.testing.assert_allclose(
        np.sort(np.nan_to_num(pruned))[:, -5:], np.sort(exact)[:, -5:]
    )
    assert np.isnan(pruned).mean() > 0.8
