"""Test that Python workers parse vector files in Arrow batches of bounded size."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from lexiloom.plans.loading import parse_and_validate_word_vectors
from lexiloom.sources import word_vectors
from lexiloom.sources.tables import table_path


@pytest.fixture
def long_lines(spark, tmp_path, monkeypatch):
    """Write 8 MB of synthetic lines and stub the parser to return its batch size in bytes."""

    @arrow_udf("array<double>")
    def get_batch_bytes(lines: pa.Array) -> pa.Array:
        return pa.array([[float(lines.nbytes)]] * len(lines))

    monkeypatch.setattr(word_vectors, "_numbers_after_word", get_batch_bytes)
    line_expr = "concat('w', id, repeat(' 0.12345', 500)) AS line"
    path = table_path(tmp_path, "vector_lines")
    spark.range(0, 2000, 1, 1).selectExpr("id AS line_no", line_expr).write.parquet(
        path, compression="gzip"
    )
    return path


def test_validation_parses_small_batches(spark, long_lines, output):
    rows = parse_and_validate_word_vectors(
        spark, long_lines, output, width=1
    ).rows.collect()
    assert len(rows) == 2000 and max(row.vector[0] for row in rows) < 2e6


def test_ingestion_parses_small_batches(spark, long_lines):
    rows = word_vectors.ingest_word_vectors(
        spark.read.parquet(long_lines), width=1
    ).collect()
    assert len(rows) == 2000 and max(row.vector[0] for row in rows) < 2e6
