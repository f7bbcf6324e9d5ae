"""Word-vector text files: a ``<count> <width>`` header, then ``<word> <number> ...`` per line."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    count,
    format_string,
    isnull,
    size,
    substring_index,
    when,
)

from lexiloom.catalog import VECTOR_DIM
from lexiloom.execution.folders import require_new_path
from lexiloom.execution.joins import lookup
from lexiloom.execution.literals import literal_table
from lexiloom.execution.session import default_settings
from lexiloom.execution.snapshots import Snapshot, materialize
from lexiloom.functions.columns import prevent_filter_pushdown
from lexiloom.functions.text import INTEGER_PATTERN, NUMBER_PATTERN, matches
from lexiloom.functions.vectors import is_valid_vector
from lexiloom.sources.lines import scan_lines
from lexiloom.sources.quarantine import OnMalformed, filter_well_formed

# Limit memory use: lines are long, and each Python worker holds several copies of a batch to parse.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def is_header(line: Column) -> Column:
    """Match header lines at any position, since concatenated files contain several."""
    return matches(line, f"{INTEGER_PATTERN} {INTEGER_PATTERN}")


def ingest_vocabulary(lines: DataFrame) -> DataFrame:
    """Return distinct words as ``(word, line_count, first_line_no)`` without parsing vectors."""
    words = _with_word_column(lines).filter(col("word") != "")
    return words.groupBy("word").agg(
        count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )


def read_words(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct words of a vector file in one pass, without numbering its lines."""
    words = _with_word_column(scan_lines(spark, path, numbered=False))
    return words.filter(col("word") != "").select("word").distinct()


def parse_word_vectors(lines: DataFrame, width: int = VECTOR_DIM) -> DataFrame:
    """Parse non-header lines into ``(line_no, word, vector, line, reason)``.

    ``line`` is populated only for malformed lines.
    """
    line = col("line")
    parsed_df = _with_word_column(lines).withColumn("vector", _numbers_after_word(line))
    vector_size = size("vector")
    reason = (
        when(col("word") == "", "no word")
        .when(
            isnull("vector"),
            "the word is not followed by numbers, one space before each",
        )
        .when(
            vector_size != width,
            format_string(f"%d numbers instead of {width}", vector_size),
        )
        .when(~is_valid_vector(col("vector"), width), "a number is out of range")
    )
    malformed_line = when(col("reason").isNotNull(), line).alias("line")
    validated_df = parsed_df.withColumn("reason", reason)
    return prevent_filter_pushdown(
        validated_df.select("line_no", "word", "vector", malformed_line, "reason")
    )


def ingest_word_vectors(
    lines: DataFrame, width: int = VECTOR_DIM, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Parse and materialize ``(word, vector, line_no)``, keeping the last valid line per word."""
    valid_df = filter_well_formed(parse_word_vectors(lines, width), on_malformed)
    with default_settings(lines.sparkSession, SMALL_ARROW_BATCH_CONF):
        vectors = materialize(valid_df.select("word", "vector", "line_no"))
    return deduplicate_word_vectors(vectors)


def deduplicate_word_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the last line per word, using an anti join on ``line_no`` to avoid sorting vectors."""
    keys = vectors.select("word", "line_no")
    word_stats = keys.groupBy("word").agg(
        F.max("line_no").alias("last"), count("*").alias("n")
    )
    duplicates = lookup(keys, word_stats.filter("n > 1"), "word").filter(
        "line_no < last"
    )
    superseded = Snapshot(duplicates.select("line_no"))
    if not superseded.rows:
        return vectors
    return lookup(vectors, superseded.frame, "line_no", "left_anti").select(
        *vectors.columns
    )


def write_word_vectors(vectors: DataFrame, path: str, width: int = VECTOR_DIM) -> None:
    """Write a materialized ``(word, vector)`` table to a new directory as full-precision text.

    The first file contains the header, so concatenating the files by name yields one vector file.
    """
    spark = vectors.sparkSession
    require_new_path(spark, path)
    header = literal_table(spark, [[f"{vectors.count()} {width}"]], "line string")
    lines = vectors.select(concat_ws(" ", "word", col("vector").cast("array<string>")))
    header.union(lines).write.text(path)


def _with_word_column(lines: DataFrame) -> DataFrame:
    data_lines = lines.filter(~is_header(col("line")))
    return data_lines.withColumn("word", substring_index("line", " ", 1))


def _numbers_after_word(line: Column) -> Column:
    """Parse the numbers after the word into an array, or return null if the format is invalid.

    On lines with hundreds of numbers, Arrow kernels are four times as fast as Spark's built-in
    regex matching and casts, including the round trip to Python.
    """
    pattern = f"^[^ ]*(?: {NUMBER_PATTERN})+ *$"

    @arrow_udf("array<double>")
    def parse_numbers(lines: pa.Array) -> pa.Array:
        valid_lines = pc.if_else(pc.match_substring_regex(lines, pattern), lines, None)
        tokens = pc.split_pattern(pc.ascii_rtrim(valid_lines, " "), " ")
        return pc.list_slice(tokens, 1).cast(pa.list_(pa.float64()))

    return parse_numbers(line)
