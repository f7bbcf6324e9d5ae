"""Helpers for building and checking small test corpora. All text is synthetic."""

import os
import random
import re
from collections import Counter

import duckdb
import pyarrow as pa

from lexiloom.execution.literals import literal_table
from tests.comparison import assert_rows

# Column names that the operators use internally, plus some that need escaping.
CONFLICTING_COLUMNS = (
    "doc row size first rank text_hash lines cuts spans origin key part count share item bin "
    "_key _slice _slices _tie _part _start a.b `tick`"
).split()


def documents(spark, rows, schema="doc_id long, text string", partitions=3):
    return literal_table(spark, rows, schema).repartition(partitions)


def with_conflicting_columns(docs):
    table = docs.toArrow()
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["mine"] * len(table), pa.string()))
    return docs.sparkSession.createDataFrame(table)


def assert_conflicting_columns_preserved(result):
    rows = result.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def prose(
    rng: random.Random, words: int, letters: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)
    )


def read_stored_rows(data_dir, table="documents", columns="doc_id, text"):
    path = os.path.join(data_dir, f"{table}.parquet")
    return duckdb.sql(f"SELECT {columns} FROM '{path}'").fetchall()


def assert_matches_sql(result, data_dir, sql, table="documents"):
    with duckdb.connect() as connection:
        connection.read_parquet(os.path.join(data_dir, f"{table}.parquet")).create_view(
            table
        )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())
