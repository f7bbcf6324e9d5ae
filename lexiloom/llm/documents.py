"""Helpers for reading corpus tables and joining per-document results back to their rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from lexiloom.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+")).cast("long")


def in_place(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Mark an expensive UDF as nondeterministic so it runs once per row, where it is applied.

    Otherwise Spark inlines it into every filter on its result, and predicate pushdown moves those
    copies below a repartition, into the few file scan tasks. Apply filters on other columns before
    the UDF.
    """
    return udf.asNondeterministic()


def document_key() -> Column:
    """Build a join key that identifies a document even when IDs are null or duplicated.

    Keys are never null and sort by ID, nulls last. Rows with the same ID and text share a key.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def pack_rows(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Return a ``doc`` key and a ``row`` struct that nests all columns to avoid name collisions."""
    key = document_key() if key is None else key
    # Materialized keys have nullable fields. Cast now, as a cast in the join would add a shuffle.
    ((_, nullable_type),) = docs.select(key).dtypes
    return docs.select(key.cast(nullable_type).alias("doc"), struct("*").alias("row"))


def unpack_rows(packed_df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct from ``pack_rows``, adding or replacing ``columns`` by name.

    Passing ``text`` also recomputes ``n_chars`` if that column exists.
    """
    names = packed_df.schema["row"].dataType.names
    result = {name.lower(): col("row")[name].alias(name) for name in names}
    if "text" in columns and "n_chars" in result:
        columns["n_chars"] = length(columns["text"]).cast("long")
    result |= {name: column.alias(name) for name, column in columns.items()}
    return packed_df.select(*result.values())
