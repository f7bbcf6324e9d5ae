"""Nearest-neighbour search over word vectors by cosine similarity."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from lexiloom.execution.snapshots import releasing_shuffles
from lexiloom.functions.matrices import to_matrix, to_vectors, unit_rows
from lexiloom.functions.vectors import is_nonzero
from lexiloom.models.search import SearchSettings, search
from lexiloom.models.word_index import build_index

# A word's vector is shuffled once per cell it is assigned to. Scale the cell size rather than the
# cell count with the vocabulary, up to what fits in a task's memory.
_CELLS = 64
_MIN_CELL_WORDS = 128
_MAX_CELL_WORDS = 8192


def find_nearest_neighbours(
    vectors: DataFrame,
    settings: SearchSettings = SearchSettings(k=10, beam=3),
    leaf_size: int | None = None,
) -> DataFrame:
    """Return ``(word, rank, neighbour, cosine)`` for every word with a non-zero vector.

    Cosine similarities are exact. Neighbours are approximate, with recall set by ``settings``.
    ``leaf_size`` is the number of words per index cell; by default it scales with vocabulary size.
    """
    if leaf_size is None:
        leaf_size = min(
            max(vectors.count() // _CELLS, _MIN_CELL_WORDS), _MAX_CELL_WORDS
        )
    with releasing_shuffles(vectors.sparkSession):
        neighbours = search(
            build_index(_normalise_vectors(vectors), leaf_size), settings
        )
    return neighbours.selectExpr(
        "word", "rank", "target AS neighbour", "score AS cosine"
    )


def _normalise_vectors(vectors: DataFrame) -> DataFrame:
    @arrow_udf("array<double>")
    def normalise_udf(batch: pa.Array) -> pa.Array:
        return to_vectors(unit_rows(to_matrix(batch)))

    vector = col("vector")
    return vectors.filter(is_nonzero(vector)).select(
        "word", normalise_udf(vector).alias("vector")
    )
