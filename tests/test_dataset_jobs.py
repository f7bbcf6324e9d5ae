"""Tests for the loading and dataset jobs on a hand-written dump, and the train/test split."""

import math

import pytest
from pyspark.sql.functions import coalesce

from lexiloom.catalog import PAIR_COLUMNS
from lexiloom.execution.literals import literal_table
from lexiloom.operators.pairs import (
    binarize_labels,
    build_pair_relation_matrix,
    get_relation_columns,
    split_train_test,
)
from lexiloom.operators.triples import Selection
from lexiloom.plans.loading import load_dump, load_feature_lines
from lexiloom.plans.merging import get_latest_edges_path, merge_dump_edges
from lexiloom.queries import datasets, steps
from lexiloom.sources.quarantine import MalformedInputError
from lexiloom.sources.tables import read_table
from tests.comparison import assert_rows
from tests.samples import write_rows


def assert_train_share(splits, train_ratio=0.8):
    assert abs(splits.count("train") / len(splits) - train_ratio) <= 2 / math.sqrt(
        len(splits)
    )


def test_load_dump_writes_graph_tables(spark, text_files, output):
    load_dump(spark, text_files[0], output)
    tables = ("relation_types", "graph_nodes", "graph_edges")
    assert [read_table(spark, output, table).count() for table in tables] == [4, 10, 15]


def test_feature_lines_are_numbered_within_their_split(spark, tmp_path, output):
    # The truncated line is synthetic test data.
    (tmp_path / "train").write_text('{"r_isa":"2"}\n\n{"r_isa":0}\n')
    (tmp_path / "test").write_text('{"r_isa":"1"}\n{"r_isa":"1\n')
    loaded_df = load_feature_lines(spark, str(tmp_path), output, ["r_isa"]).rows
    assert_rows(
        loaded_df.select("split", "line_no", "r_isa"),
        [("train", 1, 2), ("train", 3, 0), ("test", 1, 1)],
    )
    quarantined_df = spark.read.parquet(f"{output}/quarantine/features")
    assert_rows(quarantined_df.drop("reason"), [("test", 2, '{"r_isa":"1')])


def test_merge_is_idempotent_and_failed_merge_is_not_committed(
    spark, text_files, tmp_path, output
):
    edges_path = str(tmp_path / "edges.parquet")
    write_rows(
        edges_path,
        "graph_edges",
        [(1, 1, 2, 6, 100.0), (2, 4, 2, 6, None), (99, 1, 1, 6, 5.0)] * 2,
    )
    first_df = merge_dump_edges(spark, edges_path, text_files[0], output).rows
    status_counts = [
        ("confirmed", 1),
        ("updated", 1),
        ("untouched", 1),
        ("inserted", 13),
    ]
    assert_rows(first_df.groupBy("status").count(), status_counts)

    merged_path = get_latest_edges_path(spark, output)
    with pytest.raises(MalformedInputError):
        merge_dump_edges(spark, merged_path, text_files[0], output, strict=True)
    assert get_latest_edges_path(spark, output) == merged_path

    second_df = merge_dump_edges(spark, merged_path, text_files[0], output).rows
    assert_rows(second_df.drop("status"), first_df.drop("status").collect())
    assert get_latest_edges_path(spark, output) != merged_path


@pytest.mark.parametrize(
    "query",
    [
        datasets.dump_to_dataset,
        datasets.dump_to_published_dataset,
        steps.split_train_test,
    ],
)
def test_datasets_use_80_20_split(spark, small_dir, query):
    assert_train_share([row.split for row in query(spark, small_dir).collect()])


def test_split_by_pair_keeps_duplicates_together_without_hub_bias(spark, small_dir):
    rows = datasets.split_by_pair(spark, small_dir).collect()
    splits = {(row.source_name, row.destination_name): row.new_split for row in rows}
    assert all(
        splits[row.source_name, row.destination_name] == row.new_split for row in rows
    )
    assert_train_share(list(splits.values()))
    destinations = [destination for _, destination in splits]
    hub = max(set(destinations), key=destinations.count)
    assert_train_share(
        [split for (_, destination), split in splits.items() if destination == hub]
    )


def test_hash_split_depends_only_on_ordered_pair_and_seed(spark):
    pairs_df = spark.range(400).selectExpr(
        "string(id) AS source_name", "string(NULL) AS destination_name"
    )

    def get_train_ids(df, **options):
        train_df = split_train_test(df, **options).filter("split = 'train'")
        return {
            row[0]
            for row in train_df.select(coalesce(*PAIR_COLUMNS).cast("int")).collect()
        }

    train_ids = get_train_ids(pairs_df)
    assert get_train_ids(pairs_df.filter("id < 99").repartition(7)) == train_ids & set(
        range(99)
    )
    assert get_train_ids(pairs_df, seed=2) != train_ids
    assert get_train_ids(pairs_df.toDF(*reversed(PAIR_COLUMNS))) != train_ids


def test_random_split_is_complete_and_disjoint(spark):
    rows = split_train_test(spark.range(1000), 0.6, method="random").collect()
    assert sorted(row.id for row in rows) == list(range(1000))
    assert_train_share([row.split for row in rows], 0.6)


def test_relation_matrix_fills_missing_relations_with_zero(spark):
    schema = "source_name string, destination_name string, relation_name string"
    triples_df = literal_table(
        spark, [("a", "b", "r.x"), ("a", "b", "r.x"), ("b", "a", "other")], schema
    )
    assert_rows(
        build_pair_relation_matrix(triples_df, ["r.x", "none"]),
        [("a", "b", 2, 0), ("b", "a", 0, 0)],
    )


def test_invalid_or_colliding_relation_names_get_unique_columns():
    columns = get_relation_columns(["", "R_ISA", "Split", "r_isa"])
    assert list(columns.values()) == ["_", "R_ISA_", "Split_", "r_isa"]


def test_binarize_labels_converts_all_counts_or_only_given_value(spark):
    counts_df = literal_table(spark, [(0,), (2,), (3,), (None,)], "r_isa bigint")
    assert_rows(binarize_labels(counts_df, ["r_isa"]), [(0,), (1,), (1,), (None,)])
    assert_rows(
        binarize_labels(counts_df, ["r_isa"], only=2), [(0,), (1,), (3,), (None,)]
    )
