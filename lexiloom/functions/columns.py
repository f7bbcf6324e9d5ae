"""General helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier that may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col(quote_identifier(name))


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per mapping; values may be columns or literals."""
    structs = [
        struct(*[lit(value).alias(key) for key, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum a column with an optional filter, returning 0 if no rows match."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(F.sum(column if where is None else when(where, column)), lit(0))


def fraction_of_group(count_col: str, *group_by: str) -> Column:
    """Divide a count by its group total. Intended for aggregated data with few rows per group."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_by))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def deterministic_uniform(seed: int | str, *keys: str) -> Column:
    """Hash the seed and key columns to a deterministic uniform value in [0, 1).

    Null is hashed as a distinct value, so ``(null, x)`` and ``(x, null)`` give independent results.
    """
    hash_inputs = [
        column for key in keys for column in (named(key).isNull(), named(key))
    ]
    return shiftrightunsigned(xxhash64(lit(seed), *hash_inputs), 11) / float(2**53)


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed below an expensive projection.

    Spark otherwise inlines the projection's expressions into each filter and parses every line
    several times. The generator acts as a barrier to predicate pushdown.
    """
    return df.select(inline(array(struct("*"))))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
