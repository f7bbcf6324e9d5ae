"""Train, apply and persist one binary classifier per relation and model type.

Examples are rows with a ``features`` array and a ``<relation>_label`` of 1, 0 or null.
"""

import math
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from lexiloom.catalog import CONSEQUENCE, MODELLED_RELATIONS, PAIR_COLUMNS, TEST, TRAIN
from lexiloom.execution.folders import join_path
from lexiloom.execution.literals import literal_table
from lexiloom.execution.snapshots import Snapshot, checkpointed, materialize
from lexiloom.execution.threads import map_concurrently
from lexiloom.functions.columns import named, total
from lexiloom.functions.labels import label_column
from lexiloom.models.flat_forest import forest_answer
from lexiloom.models.learners import (
    MODEL_CLASSES,
    STANDARD_LEARNERS,
    BoostedTrees,
    DecisionTree,
    TrainingConfig,
    Learner,
    LinearSvm,
    RandomForest,
)
from lexiloom.sources.tables import write_table

# Each training iteration runs one task per partition and shuffles statistics from each. Keep
# partitions small for parallelism until the target count is reached, then let them grow.
_SMALL_PARTITION_ROWS = 25_000
_LARGE_PARTITION_ROWS = 400_000
_TARGET_PARTITIONS = 256

# Each task deserializes its own copy of the models it applies, at about 250 bytes per tree node.
_NODES_PER_PASS = 1_000_000
# Number of flattened forest nodes that fit in the memory of one MLlib tree node.
_FLAT_NODES_PER_NODE = 10

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_MODEL_OUTPUT_PARAMS = ("predictionCol", "rawPredictionCol", "probabilityCol")
_MANIFEST_SCHEMA = (
    "position int, relation string, code string, train_rows bigint, positives bigint"
)


@dataclass(frozen=True)
class Classifier:
    """A trained binary classifier for one relation.

    If the training data has fewer than two classes, ``model`` is None and the classifier predicts
    the only class present, or negative if there was no data. Counts refer to the rows trained on.
    """

    relation: str
    code: str
    train_rows: int
    positives: int
    model: Model | None

    @property
    def constant(self) -> float:
        """The constant prediction used when there is no model."""
        return float(self.positives > 0)

    @property
    def nodes(self) -> int:
        """The node count of a tree-based model, or 0 for other models."""
        return getattr(self.model, "totalNumNodes", 0) or getattr(
            self.model, "numNodes", 0
        )

    @property
    def prediction_column(self) -> str:
        """The name of the column added by ``with_predictions``."""
        return prediction_column(self.relation, self.code)

    @property
    def score_column(self) -> str:
        """The name of the column added by ``with_scores``."""
        return f"{self.relation}_{self.code}_score"


def prediction_column(relation: str, model_code: str) -> str:
    """Return the prediction column name for a relation and model type."""
    return f"{relation}_{model_code}_pred"


def train_and_test(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into train and test sets by the ``split`` column."""
    return examples.filter(col("split") == TRAIN), examples.filter(col("split") == TEST)


def fit_classifiers(
    train: DataFrame,
    relations: Sequence[str] = MODELLED_RELATIONS,
    learners: Sequence[Learner] = STANDARD_LEARNERS,
    config: TrainingConfig = TrainingConfig(),
    count_col: str | None = None,
) -> list[Classifier]:
    """Fit every learner for every relation, using the rows with a non-null label for that relation.

    Training data is prepared once for all fits and is partitioned and sorted by content, so a seed
    gives the same model regardless of input order. Duplicates are aggregated into one weighted row,
    except for random forests, whose bootstrap must sample each duplicate independently.

    If ``train`` is already materialized with a column of duplicate counts, pass its name as
    ``count_col``. Features are then shuffled once and not materialized again. This requires
    sampling to be disabled.
    """
    if count_col and config.max_train_rows:
        raise ValueError(
            "counted rows cannot be drawn one by one; set max_train_rows to 0"
        )
    labels = [f"label_{i}" for i in range(len(relations))]
    columns = [
        "features",
        *[named(label_column(r)).alias(n) for r, n in zip(relations, labels)],
    ]
    aggs = {f"known_{label}": total("count", isnotnull(label)) for label in labels}
    aggs |= {f"positive_{label}": total("count", col(label) == 1) for label in labels}
    aggs["copies"], num_features = total("count"), F.max(size("features"))

    def fit(task: tuple[Learner, str, str]) -> Classifier:
        learner, relation, label = task
        train_rows = stats[f"known_{label}"]
        positives = stats[f"positive_{label}"]
        model = None
        if 0 < positives < train_rows:
            target = (
                col(label)
                .cast("double")
                .alias("label", metadata=_BINARY_LABEL_METADATA)
            )
            prepared = training_sets[isinstance(learner, RandomForest)]
            examples = prepared.dropna(subset=label).select("features", target, "count")
            model = learner.estimator().setWeightCol("count").fit(examples)
        return Classifier(relation, learner.code, train_rows, positives, model)

    tasks = [
        (learner, *target) for learner in learners for target in zip(relations, labels)
    ]
    with ExitStack() as cleanup:
        if count_col:
            rows = train.select(*columns, named(count_col).alias("count")).dropna(
                "all", subset=labels
            )
            counts_by_hash = rows.groupBy(xxhash64("features"), *labels).agg(
                F.sum("count").alias("count"), num_features.alias("width")
            )
            aggs |= {"rows": F.count("*"), "width": F.max("width")}
            stats = (
                counts_by_hash.agg(*[expr.alias(name) for name, expr in aggs.items()])
                .first()
                .asDict()
            )
        else:
            labelled = _sample_training_rows(
                train.select(*columns).dropna("all", subset=labels), config
            )
            snapshot = Snapshot(
                labelled.groupBy("features", *labels).count(),
                width=num_features,
                **aggs,
            )
            cleanup.callback(snapshot.discard)
            rows, stats = snapshot.frame, snapshot.metrics
        # Checkpoint to preserve partitioning and avoid shipping the plan to thousands of tasks.
        training_sets = {
            expand_duplicates: cleanup.enter_context(
                checkpointed(
                    _partition_training_rows(
                        rows, stats, labels, expand_duplicates, distinct=not count_col
                    )
                )
            )
            for expand_duplicates in {
                isinstance(learner, RandomForest) for learner in learners
            }
        }
        return map_concurrently(train.sparkSession, fit, tasks, config.concurrent_fits)


def _sample_training_rows(labelled: DataFrame, config: TrainingConfig) -> DataFrame:
    if (
        not config.max_train_rows
        or (num_rows := labelled.count()) <= config.max_train_rows
    ):
        return labelled
    return labelled.sample(config.max_train_rows / num_rows, config.seed)


def _partition_training_rows(
    rows: DataFrame,
    stats: Mapping[str, int],
    labels: Sequence[str],
    expand_duplicates: bool,
    distinct: bool,
) -> DataFrame:
    """Partition weighted rows by feature hash.

    With ``expand_duplicates``, each row is exploded into unit-weight rows spread evenly across
    partitions. Otherwise duplicates land in the same partition, and are aggregated there unless
    the input is already ``distinct``.
    """
    total_count = F.sum("count").alias("count")
    if expand_duplicates and not distinct:
        rows = rows.groupBy("features", *labels).agg(total_count)
        distinct = True
    num_rows = stats["copies" if expand_duplicates else "rows"]
    num_partitions = max(
        min(math.ceil(num_rows / _SMALL_PARTITION_ROWS), _TARGET_PARTITIONS),
        math.ceil(num_rows / _LARGE_PARTITION_ROWS),
        1,
    )
    feature_hash = xxhash64("features")
    count = col("count")
    num_salts = least(count, lit(num_partitions if expand_duplicates else 1))
    partition_id = (
        pmod(feature_hash, lit(num_partitions)) + col("share")
    ) % num_partitions
    partitioned = (
        rows.withColumn("share", explode(sequence(lit(0), num_salts - 1)))
        .withColumn("home", partition_id.cast("int"))
        .repartitionById(num_partitions, col("home"))
    )
    if not distinct:
        partitioned = partitioned.groupBy("home", "features", *labels).agg(total_count)
    sorted_rows = partitioned.sortWithinPartitions(feature_hash, *labels)
    if expand_duplicates:
        num_copies = ceil((count - col("share")) / num_partitions).cast("int")
        count = explode(array_repeat(lit(1), num_copies))
    # Like the class count, the feature count goes in metadata to save MLlib one job per fit.
    feature_metadata = {"ml_attr": {"num_attrs": stats["width"] or 0}}
    return sorted_rows.select(
        array_to_vector("features").alias("features", metadata=feature_metadata),
        *labels,
        count.alias("count"),
    )


def with_predictions(
    examples: DataFrame, classifiers: Sequence[Classifier]
) -> DataFrame:
    """Add each classifier's prediction (0.0 or 1.0) without a shuffle."""
    return _apply_classifiers(examples, classifiers, "predictionCol")


def with_scores(examples: DataFrame, classifiers: Sequence[Classifier]) -> DataFrame:
    """Add each tree-based classifier's positive-class probability."""
    return _apply_classifiers(examples, classifiers, "probabilityCol")


def group_by_model_size(
    classifiers: Sequence[Classifier], flatten_forests: bool = False
) -> list[list[Classifier]]:
    """Group classifiers to fit the per-pass node limit, which only a single model may exceed.

    With ``flatten_forests``, random forests are sized by their flattened array representation.
    """
    groups, group_size = [], 0
    for classifier in classifiers:
        model_size = classifier.nodes / (
            _FLAT_NODES_PER_NODE if flatten_forests and _has_forest(classifier) else 1
        )
        if not groups or (group_size and group_size + model_size > _NODES_PER_PASS):
            groups.append([])
            group_size = 0
        groups[-1].append(classifier)
        group_size += model_size
    return groups


def _has_forest(classifier: Classifier) -> bool:
    return isinstance(classifier.model, MODEL_CLASSES[RandomForest.code])


def _apply_classifiers(
    examples: DataFrame, classifiers: Sequence[Classifier], output: str
) -> DataFrame:
    """Apply classifiers in one or more passes.

    Each extra pass materializes all rows again, so forests are flattened if one pass is not enough.
    """
    flatten_forests = len(group_by_model_size(classifiers)) > 1
    for pass_index, group in enumerate(
        group_by_model_size(classifiers, flatten_forests)
    ):
        examples = _score_single_pass(
            materialize(examples) if pass_index else examples,
            group,
            output,
            flatten_forests,
        )
    return examples


def _score_single_pass(
    examples: DataFrame,
    classifiers: Sequence[Classifier],
    output: str,
    flatten_forests: bool,
) -> DataFrame:
    spark = examples.sparkSession
    features = col("features")
    is_score = output == "probabilityCol"
    forests = {
        f"_output_{position}": classifier.model
        for position, classifier in enumerate(classifiers)
        if flatten_forests and _has_forest(classifier)
    }
    forest_outputs = map_concurrently(
        spark,
        lambda forest: forest_answer(spark, forest, features, is_score),
        forests.values(),
    )
    scored = examples.withColumns(
        dict(zip(forests, forest_outputs), _vector=array_to_vector(features))
    )
    output_cols = []
    for position, classifier in enumerate(classifiers):
        model, value = classifier.model, lit(classifier.constant)
        if f"_output_{position}" in forests:
            value = col(f"_output_{position}")
        elif model is not None:
            # MLlib skips outputs whose column name is empty.
            params = {name: "" for name in _MODEL_OUTPUT_PARAMS if model.hasParam(name)}
            params |= {"featuresCol": "_vector", output: f"_output_{position}"}
            scored = model.transform(
                scored, {model.getParam(k): v for k, v in params.items()}
            )
            value = col(params[output])
            if is_score:
                value = vector_to_array(value)[1]
        column = classifier.score_column if is_score else classifier.prediction_column
        output_cols.append(value.alias(column, metadata={}))
    return scored.select(*map(named, examples.columns), *output_cols)


def classify_relations(
    train: DataFrame,
    test: DataFrame,
    relations: Sequence[str] = MODELLED_RELATIONS,
    learners: Sequence[Learner] = STANDARD_LEARNERS,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Fit on ``train`` and add a ``<relation>_<model>_pred`` column per classifier to ``test``."""
    return with_predictions(test, fit_classifiers(train, relations, learners, config))


def classify_random_forest(
    train: DataFrame, test: DataFrame, relation: str, **settings
) -> DataFrame:
    """Add ``<relation>_RF_pred`` to ``test``; ``settings`` are passed to ``RandomForest``."""
    return classify_relations(train, test, [relation], [RandomForest(**settings)])


def classify_decision_tree(
    train: DataFrame, test: DataFrame, relation: str, **settings
) -> DataFrame:
    """Add ``<relation>_DT_pred`` to ``test``; ``settings`` are passed to ``DecisionTree``."""
    return classify_relations(train, test, [relation], [DecisionTree(**settings)])


def classify_linear_svm(
    train: DataFrame, test: DataFrame, relation: str, **settings
) -> DataFrame:
    """Add ``<relation>_SVC_pred`` to ``test``; ``settings`` are passed to ``LinearSvm``."""
    return classify_relations(train, test, [relation], [LinearSvm(**settings)])


def classify_boosted_trees(
    train: DataFrame, test: DataFrame, relation: str = CONSEQUENCE, **settings
) -> DataFrame:
    """Add ``<relation>_GBT_pred`` to ``test``; ``settings`` are passed to ``BoostedTrees``."""
    return classify_relations(train, test, [relation], [BoostedTrees(**settings)])


def select_predictions(
    scored: DataFrame,
    relations: Sequence[str] = MODELLED_RELATIONS,
    learners: Sequence[Learner] = STANDARD_LEARNERS,
    keys: Sequence[str] = PAIR_COLUMNS,
) -> DataFrame:
    """Select ``keys``, followed by the label and prediction columns for each relation."""
    columns = list(keys)
    for relation in relations:
        columns.append(label_column(relation))
        columns += [prediction_column(relation, learner.code) for learner in learners]
    return scored.select(*map(named, columns))


def save_classifiers(
    spark: SparkSession, classifiers: Sequence[Classifier], folder: str
) -> None:
    """Save the models to a new folder, then write a manifest that lists them."""

    def save(position: int) -> None:
        if (model := classifiers[position].model) is not None:
            model.save(join_path(folder, f"model-{position}"))

    map_concurrently(spark, save, range(len(classifiers)))
    entries = [
        (i, c.relation, c.code, c.train_rows, c.positives)
        for i, c in enumerate(classifiers)
    ]
    write_table(
        literal_table(spark, entries, _MANIFEST_SCHEMA), join_path(folder, "manifest")
    )


def load_classifiers(spark: SparkSession, folder: str) -> list[Classifier]:
    """Load the classifiers saved by ``save_classifiers``."""

    def load(entry: tuple[int, str, str, int, int]) -> Classifier:
        position, relation, model_code, train_rows, positives = entry
        model = None
        if 0 < positives < train_rows:
            model = MODEL_CLASSES[model_code].load(
                join_path(folder, f"model-{position}")
            )
        return Classifier(relation, model_code, train_rows, positives, model)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        join_path(folder, "manifest")
    )
    return map_concurrently(spark, load, sorted(manifest.collect()))
