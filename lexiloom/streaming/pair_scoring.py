"""Score a stream of word pairs with a model that is trained once and saved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from lexiloom.catalog import ISA, PAIR_COLUMNS, REDUCED_DIM
from lexiloom.execution.folders import join_path
from lexiloom.functions.columns import named
from lexiloom.functions.labels import label_column
from lexiloom.models.classifiers import (
    fit_classifiers,
    load_classifiers,
    save_classifiers,
    with_scores,
)
from lexiloom.models.learners import Learner, RandomForest
from lexiloom.operators.features import validate_vectors, build_valid_examples
from lexiloom.sources.versions import VersionedFolder
from lexiloom.streaming.arrivals import checkpointed

_SCHEMA = (
    "row_no bigint, source_name string, destination_name string, label int, score double, "
    "prediction int, reason string, outcome string"
)


class PairScoring:
    """A saved model for one relation and its scores, both stored under ``output``.

    Scored and rejected rows go to two partitions of one file sink, whose metadata log guarantees
    exactly-once output.
    """

    def __init__(self, spark: SparkSession, output: str, components: int = REDUCED_DIM):
        self._spark = spark
        self._output = output
        self._components = components
        self._model = VersionedFolder(spark, join_path(output, "model"))
        self._sink = join_path(output, "rows")

    def train_once(
        self,
        train_df: DataFrame,
        relation: str = ISA,
        learner: Learner = RandomForest(),
    ) -> None:
        """Fit a tree-based model on feature rows and save it, unless one is already saved."""
        if self._model.current() is None:
            examples = build_valid_examples(train_df, [relation], self._components)
            classifiers = fit_classifiers(examples, [relation], [learner])
            with self._model.new_version() as model_path:
                save_classifiers(self._spark, classifiers, model_path)

    def start(
        self, features_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Score streaming feature rows with the saved model, resuming from the last checkpoint."""
        model_path = self._model.current()
        if model_path is None:
            raise FileNotFoundError(f"no trained model in {self._model.path}")
        (classifier,) = load_classifiers(self._spark, model_path)
        examples = build_valid_examples(
            features_df, [classifier.relation], self._components
        )
        score = named(classifier.score_column)
        scored_df = with_scores(examples, [classifier]).select(
            "row_no",
            *PAIR_COLUMNS,
            named(label_column(classifier.relation)).alias("label"),
            score.alias("score"),
            (score > 0.5).cast("int").alias("prediction"),
            lit("scored").alias("outcome"),
        )
        invalid_df = validate_vectors(features_df, self._components).filter(
            isnotnull("reason")
        )
        rejected_df = invalid_df.select(
            "row_no", *PAIR_COLUMNS, "reason", lit("set_aside").alias("outcome")
        )
        output_df = scored_df.unionByName(rejected_df, allowMissingColumns=True)
        writer = checkpointed(output_df, self._output, interval)
        return writer.partitionBy("outcome").format("parquet").start(self._sink)

    def read(self) -> DataFrame:
        """Return the rows scored so far."""
        return self._rows("scored").drop("reason")

    def set_aside(self) -> DataFrame:
        """Return the rows rejected for invalid vectors, with the rejection reason."""
        return self._rows("set_aside").select("row_no", *PAIR_COLUMNS, "reason")

    def _rows(self, outcome: str) -> DataFrame:
        sink_df = self._spark.read.schema(_SCHEMA).parquet(self._sink)
        return sink_df.filter(col("outcome") == outcome).drop("outcome")
