"""Join word vectors to pairs and convert the pairs to examples for the classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, when

from lexiloom.catalog import ENDPOINT_FEATURE_COLUMNS, MODELLED_RELATIONS, REDUCED_DIM
from lexiloom.execution.joins import lookup_endpoints
from lexiloom.functions.columns import named
from lexiloom.functions.vectors import is_valid_vector
from lexiloom.operators.pairs import cast_labels


def attach_pair_vectors(
    pairs: DataFrame, vectors: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``source_features`` and ``destination_features`` from a ``(word, reduced)`` table.

    A pair with an unknown word is dropped, or kept with a null vector if ``how`` is ``"left"``.
    """
    word_features = vectors.select(
        col("word").alias("name"), col("reduced").alias("features")
    )
    return lookup_endpoints(pairs, word_features, "name", how).select(
        *map(named, pairs.columns), *ENDPOINT_FEATURE_COLUMNS
    )


def validate_vectors(features: DataFrame, width: int = REDUCED_DIM) -> DataFrame:
    """Add a ``reason`` column, non-null where either vector is not ``width`` finite numbers."""
    errors = [
        when(
            ~is_valid_vector(col(column), width),
            f"{column} is not {width} finite numbers",
        )
        for column in ENDPOINT_FEATURE_COLUMNS
    ]
    return features.withColumn("reason", coalesce(*errors))


def assemble_features(features: DataFrame) -> DataFrame:
    """Replace the source and destination vectors with their concatenation, ``features``."""
    return features.withColumn("features", concat(*ENDPOINT_FEATURE_COLUMNS)).drop(
        *ENDPOINT_FEATURE_COLUMNS
    )


def to_examples(
    features: DataFrame, relations: Sequence[str] = MODELLED_RELATIONS
) -> DataFrame:
    """Build a ``features`` array and a class label per relation from rows with valid vectors."""
    return cast_labels(assemble_features(features), relations)


def build_valid_examples(
    features: DataFrame,
    relations: Sequence[str] = MODELLED_RELATIONS,
    width: int = REDUCED_DIM,
) -> DataFrame:
    """Convert feature rows to examples, dropping rows with invalid vectors."""
    valid_rows = (
        validate_vectors(features, width).filter(isnull("reason")).drop("reason")
    )
    return to_examples(valid_rows, relations)
