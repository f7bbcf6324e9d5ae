"""The four classifier types and their hyperparameters."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Estimator
from pyspark.ml import classification as mllib

from lexiloom.catalog import SEED


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings shared by all models in a job.

    Deep trees grow with the training data, but a model must fit in one process. Labelled data with
    more than ``max_train_rows`` rows is therefore Bernoulli-sampled to about that size using
    ``seed``; 0 disables sampling. Hyperparameters never depend on the data. Up to
    ``concurrent_fits`` models train in parallel, each caching its own copy of the sample.
    """

    max_train_rows: int = 250_000
    seed: int = SEED
    concurrent_fits: int = 10


# For reports on the training set itself, using models whose size does not grow with the data.
NO_SAMPLING_CONFIG = TrainingConfig(max_train_rows=0)


@dataclass(frozen=True)
class RandomForest:
    """A random forest of deep decision trees."""

    trees: int = 50
    max_depth: int = 30
    seed: int = SEED
    code: ClassVar[str] = "RF"

    def estimator(self) -> Estimator:
        """Return the MLlib estimator. Caching node ids avoids resending trees to the executors."""
        return mllib.RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            seed=self.seed,
            cacheNodeIds=True,
        )


@dataclass(frozen=True)
class DecisionTree:
    """A single deep decision tree."""

    max_depth: int = 30
    seed: int = SEED
    code: ClassVar[str] = "DT"

    def estimator(self) -> Estimator:
        """Return the MLlib estimator."""
        return mllib.DecisionTreeClassifier(maxDepth=self.max_depth, seed=self.seed)


@dataclass(frozen=True)
class LinearSvm:
    """An unregularised linear support vector machine with an intercept.

    ``aggregation_depth`` only affects gradient aggregation; each level adds a stage per iteration.
    """

    max_iterations: int = 300
    aggregation_depth: int = 5
    code: ClassVar[str] = "SVC"

    def estimator(self) -> Estimator:
        """Return the MLlib estimator."""
        return mllib.LinearSVC(
            maxIter=self.max_iterations, aggregationDepth=self.aggregation_depth
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted shallow trees, one for each boosting round."""

    rounds: int = 20
    max_depth: int = 5
    step_size: float = 0.1
    seed: int = SEED
    code: ClassVar[str] = "GBT"

    def estimator(self) -> Estimator:
        """Return the MLlib estimator."""
        return mllib.GBTClassifier(
            maxIter=self.rounds,
            maxDepth=self.max_depth,
            stepSize=self.step_size,
            seed=self.seed,
        )


Learner = RandomForest | DecisionTree | LinearSvm | BoostedTrees

STANDARD_LEARNERS = (RandomForest(), DecisionTree(), LinearSvm())

MODEL_CLASSES = {
    RandomForest.code: mllib.RandomForestClassificationModel,
    DecisionTree.code: mllib.DecisionTreeClassificationModel,
    LinearSvm.code: mllib.LinearSVCModel,
    BoostedTrees.code: mllib.GBTClassificationModel,
}
