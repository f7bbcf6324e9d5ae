"""Load raw text into typed Parquet tables.

Every job writes ``<output_dir>/<table>.parquet`` and fails if ``output_dir`` already exists.
Malformed lines are written to ``<output_dir>/quarantine`` with their line numbers, or fail the job
if ``strict`` is set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexiloom.catalog import PROFILED_RELATIONS, VECTOR_DIM
from lexiloom.execution.folders import require_new_path
from lexiloom.execution.partitions import ensure_parallelism
from lexiloom.execution.session import default_settings
from lexiloom.execution.threads import map_concurrently
from lexiloom.functions.labels import label_count
from lexiloom.plans.results import JobResult, quarantine_path
from lexiloom.sources.dump import (
    EDGE,
    KINDS,
    NODE,
    RELATION_TYPE,
    TABLE_SHAPES,
    parse_dump,
)
from lexiloom.sources.feature_files import parse_feature_lines, scan_feature_lines
from lexiloom.sources.lines import scan_lines
from lexiloom.sources.quarantine import ValidatedInput
from lexiloom.sources.splits import SplitPaths
from lexiloom.sources.tables import table_path, write_table
from lexiloom.sources.word_vectors import (
    SMALL_ARROW_BATCH_CONF,
    ingest_vocabulary,
    parse_word_vectors,
    deduplicate_word_vectors,
)

TABLE_NAMES = {
    RELATION_TYPE: "relation_types",
    NODE: "graph_nodes",
    EDGE: "graph_edges",
}


def parse_and_validate_dump(
    spark: SparkSession,
    dump_path: str,
    output_dir: str,
    kinds: Sequence[str] = KINDS,
    strict: bool = False,
) -> ValidatedInput:
    """Parse and validate a dump in a single pass, partitioning the records by kind."""
    records = parse_dump(ensure_parallelism(scan_lines(spark, dump_path)), kinds)
    return ValidatedInput(
        records, quarantine_path(output_dir, "dump"), strict, partition_by="kind"
    )


def parse_and_validate_word_vectors(
    spark: SparkSession,
    vectors_path: str,
    output_dir: str,
    width: int = VECTOR_DIM,
    strict: bool = False,
) -> JobResult:
    """Parse a word-vector file in a single pass into a materialized ``(word, vector, line_no)`` table."""
    parsed = parse_word_vectors(
        ensure_parallelism(scan_lines(spark, vectors_path)), width
    )
    with default_settings(spark, SMALL_ARROW_BATCH_CONF):
        validated = ValidatedInput(
            parsed, quarantine_path(output_dir, "vectors"), strict
        )
    word_vectors = deduplicate_word_vectors(
        validated.accepted().select("word", "vector", "line_no")
    )
    return JobResult(word_vectors, validated.rejected)


def load_dump(
    spark: SparkSession,
    dump_path: str,
    output_dir: str,
    kinds: Sequence[str] = KINDS,
    strict: bool = False,
) -> JobResult:
    """Load a dump into relation-type, node and edge tables, optionally limited to ``kinds``.

    ``output_dir`` is laid out as a data directory. The result holds the table for the last kind.
    """
    require_new_path(spark, output_dir)
    validated = parse_and_validate_dump(spark, dump_path, output_dir, kinds, strict)

    def write_records(kind: str) -> DataFrame:
        table = TABLE_SHAPES[kind](validated.accepted(kind))
        return write_table(table, table_path(output_dir, TABLE_NAMES[kind]))

    return JobResult(
        map_concurrently(spark, write_records, kinds)[-1], validated.rejected
    )


def load_vocabulary(
    spark: SparkSession, vectors_path: str, output_dir: str
) -> JobResult:
    """Write the distinct words of a word-vector file."""
    require_new_path(spark, output_dir)
    vocabulary = ingest_vocabulary(scan_lines(spark, vectors_path))
    return JobResult(write_table(vocabulary, table_path(output_dir, "vocabulary")))


def load_word_vectors(
    spark: SparkSession,
    vectors_path: str,
    output_dir: str,
    width: int = VECTOR_DIM,
    strict: bool = False,
) -> JobResult:
    """Write one validated vector per word."""
    require_new_path(spark, output_dir)
    result = parse_and_validate_word_vectors(
        spark, vectors_path, output_dir, width, strict
    )
    return JobResult(
        write_table(result.rows, table_path(output_dir, "word_vectors")),
        result.set_aside,
    )


def load_feature_lines(
    spark: SparkSession,
    feature_paths: SplitPaths,
    output_dir: str,
    relations: Sequence[str] = PROFILED_RELATIONS,
    strict: bool = False,
) -> JobResult:
    """Load feature files into a table of names, relation counts and dense vectors."""
    require_new_path(spark, output_dir)
    parsed = parse_feature_lines(
        ensure_parallelism(scan_feature_lines(spark, feature_paths)), relations
    )
    validated = ValidatedInput(parsed, quarantine_path(output_dir, "features"), strict)
    count_cols = {relation: label_count(relation) for relation in relations}
    features = validated.accepted().drop("line").withColumns(count_cols)
    return JobResult(
        write_table(features, table_path(output_dir, "features")), validated.rejected
    )
