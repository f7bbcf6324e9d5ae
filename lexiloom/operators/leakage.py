"""Measure data leakage between the train and test splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from lexiloom.catalog import PAIR_COLUMNS, TEST, TRAIN
from lexiloom.execution.joins import lookup_endpoints
from lexiloom.functions.columns import explode_rows, total

OVERLAP_TYPES = ("same_pair", "reversed_pair", "both_words", "one_word", "none")


def classify_pair_overlap(pairs: DataFrame, match_reversed: bool = True) -> DataFrame:
    """Classify each distinct test pair by its overlap with train, ignoring rows with a null name.

    Returns the two names, ``test_rows`` and ``overlap``, the first match in ``OVERLAP_TYPES``.
    Without ``match_reversed``, a pair that appears reversed in train counts as ``both_words``.
    """
    valid_rows = pairs.dropna(subset=PAIR_COLUMNS)
    source, destination = map(col, PAIR_COLUMNS)
    in_train = col("split") == TRAIN
    in_test = col("split") == TEST
    # Also emit each train row with its pair reversed, so one aggregation replaces two joins.
    both_directions = explode_rows(
        [
            {"source_name": source, "destination_name": destination, "reversed": False},
            {"source_name": destination, "destination_name": source, "reversed": True},
        ]
    )
    is_reversed = col("reversed")
    test_pairs = (
        valid_rows.select("split", both_directions)
        .filter(~is_reversed | (in_train & lit(match_reversed)))
        .groupBy(*PAIR_COLUMNS)
        .agg(
            count_if(in_test).alias("test_rows"),
            bool_or(in_train & ~is_reversed).alias("same_pair"),
            bool_or(is_reversed).alias("reversed_pair"),
        )
        .filter(col("test_rows") > 0)
    )
    train_words = valid_rows.filter(in_train).select(
        explode(array(*PAIR_COLUMNS)).alias("name")
    )
    train_vocab = train_words.distinct().withColumn("seen", lit(True))
    flagged = lookup_endpoints(
        test_pairs, train_vocab, "name", "left", sample=valid_rows.filter(in_test)
    )
    return flagged.select(
        *PAIR_COLUMNS, "test_rows", _overlap_type_expr().alias("overlap")
    )


def count_split_overlap(pairs: DataFrame) -> DataFrame:
    """Count test rows and distinct test pairs per overlap type, including zero counts."""
    counts = []
    for overlap_type in OVERLAP_TYPES:
        matches_type = col("overlap") == overlap_type
        row_count = total("test_rows", matches_type)
        counts.append(
            struct(
                lit(overlap_type).alias("overlap"),
                row_count.alias("test_rows"),
                count_if(matches_type).alias("test_pairs"),
                try_divide(row_count, F.sum("test_rows")).alias("share"),
            )
        )
    return (
        classify_pair_overlap(pairs)
        .agg(array(*counts).alias("report"))
        .select(inline("report"))
    )


def _overlap_type_expr() -> Column:
    source_seen = col("source_seen")
    destination_seen = col("destination_seen")
    return (
        when(col("same_pair"), "same_pair")
        .when(col("reversed_pair"), "reversed_pair")
        .when(source_seen & destination_seen, "both_words")
        .when(source_seen | destination_seen, "one_word")
        .otherwise("none")
    )
