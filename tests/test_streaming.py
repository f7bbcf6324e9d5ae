"""Test that streams match batch results across arrival orders, batch boundaries and restarts."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lexiloom.catalog import PAIR_COLUMNS
from lexiloom.execution.literals import literal_table
from lexiloom.execution.session import OFF_HEAP_STATE
from lexiloom.models.classifiers import load_classifiers, with_scores
from lexiloom.models.learners import RandomForest
from lexiloom.operators.features import build_valid_examples
from lexiloom.queries.inputs import read_stored_graph
from lexiloom.sources.tables import read_table, table_path
from lexiloom.streaming.arrivals import read_table_stream
from lexiloom.streaming.dump_triples import DumpTriples
from lexiloom.streaming.pair_labels import PairLabels
from lexiloom.streaming.pair_scoring import PairScoring
from lexiloom.streaming.upserts import UpsertTable
from tests.comparison import assert_matches_sql, assert_rows
from tests.plans import get_physical_plan, watching_writes
from tests.samples import make_edge_case_tables, make_lines_df, write_rows


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


def make_batch_writer(input_dir, table):
    rows = make_edge_case_tables()[table]
    return lambda batch_id: write_rows(
        input_dir / f"{batch_id}.parquet", table, rows[batch_id::3]
    )


def test_later_records_insert_update_and_delete_triple(spark, output):
    triples = DumpTriples(
        spark, output, literal_table(spark, ["a", "b"], "word string")
    )
    batches = [
        (10, ["rid=1|n1=1|n2=1|t=6|w=30", 'eid=1|n="a"|t=1|w=1'], []),
        (20, ['rtid=6|name="r_isa"|long_label=""|info=""'], [("a", "a")]),
        (30, ['eid=1|n="b"|t=1|w=1'], [("b", "b")]),
        (0, ['eid=1|n="a"|t=1|w=1'], [("b", "b")]),
        (40, ['eid=1|n="b"|t=8|w=1'], []),
    ]
    for batch_id, (offset, lines, expected) in enumerate(batches):
        triples.apply_batch(
            make_lines_df(spark, lines).withColumn("line_no", col("line_no") + offset),
            batch_id,
        )
        assert_rows(triples.read().select(*PAIR_COLUMNS), expected)


def test_batch_pushes_node_id_range_down_to_edge_scan(spark, output, setting):
    triples = DumpTriples(spark, output, literal_table(spark, ["a"], "word string"))

    def capture_edge_scans(batch_id, dump_line):
        plan_lines = []
        with watching_writes(
            lambda df: plan_lines.extend(get_physical_plan(df).splitlines())
        ):
            triples.apply_batch(make_lines_df(spark, [dump_line]), batch_id)
        return [
            line for line in plan_lines if "FileScan" in line and "/edge_ends/" in line
        ]

    with setting("spark.sql.maxMetadataStringLength", "2000"):
        assert not capture_edge_scans(0, "rid=1|n1=1|n2=2|t=6|w=30")
        assert not capture_edge_scans(1, "rid=2|n1=2|n2=7|t=6|w=30")
        (scan,) = capture_edge_scans(2, 'eid=7|n="a"|t=1|w=1')
    assert "GreaterThanOrEqual(node_id,7), LessThanOrEqual(node_id,7)" in scan


def test_edge_id_state_uses_rocksdb_in_default_session(spark, awkward_dir, output):
    session = spark.newSession()
    for key in OFF_HEAP_STATE:
        session.conf.unset(key)
    edges_df = read_table_stream(
        session, table_path(awkward_dir, "graph_edges"), "graph_edges"
    )
    query = PairLabels(session, output).start(
        replace(read_stored_graph(session, awkward_dir), edges=edges_df)
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert not any(session.conf.get(key, None) for key in OFF_HEAP_STATE)


def test_pair_scoring_trains_once_and_scores_each_row_once(
    spark, awkward_dir, inbox, output
):
    features_df = read_table(spark, awkward_dir, "feature_rows")
    write_batch = make_batch_writer(inbox, "feature_rows")
    for batch_ids, train_df in (([0], features_df), ([1, 2], None)):
        for batch_id in batch_ids:
            write_batch(batch_id)
        scoring = PairScoring(spark, output)
        scoring.train_once(train_df, learner=RandomForest(5, 4))
        scoring.start(
            read_table_stream(spark, str(inbox), "feature_rows", 1)
        ).awaitTermination()
    (model_path,) = Path(output, "model").iterdir()
    batch_scores_df = with_scores(
        build_valid_examples(features_df), load_classifiers(spark, str(model_path))
    )
    expected = batch_scores_df.select(
        "row_no", *PAIR_COLUMNS, "r_isa_label", "r_isa_RF_score"
    ).collect()
    assert_rows(scoring.read().drop("prediction"), expected)
    assert scoring.set_aside().count() == features_df.count() - len(expected) > 0


def test_upserts_are_idempotent_across_replays_and_compaction(spark, output):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = UpsertTable(spark, output, "key string, n bigint", sum_by_key, fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.upsert(
            literal_table(spark, [("k", 10**batch_id)], "key string, n bigint"),
            batch_id,
        )
    assert_rows(table.read(), [("k", 11111)])
    assert_rows(table.read(through=2), [("k", 111)])
    assert_rows(table.unmerged(), [("k", 1111), ("k", 10000)])
