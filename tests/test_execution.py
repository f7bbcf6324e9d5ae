"""Tests for skewed joins, snapshots and the shared directory."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from lexiloom.execution import folders
from lexiloom.execution.joins import expand, fits_broadcast, lookup
from lexiloom.execution.partitions import (
    estimated_bytes,
    has_stable_order,
    ensure_parallelism,
)
from lexiloom.execution.running import with_prefix_sum
from lexiloom.execution.snapshots import (
    Snapshot,
    materialize,
    materialize_and_release,
    measured_bytes,
    temporary_snapshots,
)
from lexiloom.execution.threads import map_concurrently
from lexiloom.sources.tables import write_table
from tests.comparison import assert_rows
from tests.plans import assert_scalable, get_physical_plan, watching_writes


def make_skewed_df(spark, num_rows, hot_key="0"):
    """Build a DataFrame in which a third of the rows share one hot key."""
    return spark.range(0, num_rows, 1, 12).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 997) AS key", "id"
    )


def largest_task_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how, hot):
    fact_df = make_skewed_df(spark, 3000, hot)
    dim_df = spark.range(0, 997, 2).selectExpr("cast(id AS int) AS key", "-id AS value")
    assert_rows(
        lookup(fact_df, dim_df, "key", how), fact_df.join(dim_df, "key", how).collect()
    )


def test_expand_with_hot_keys_on_both_sides_matches_plain_join(spark, as_if_large):
    left = make_skewed_df(spark, 300)
    right = make_skewed_df(spark, 240).withColumnRenamed("id", "other")
    assert_rows(expand(left, right, "key"), left.join(right, "key").collect())


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "copies"]
)
def test_lookup_distributes_hot_key_across_partitions(spark, setting, columns):
    fact_df = make_skewed_df(spark, 300_000).select(*columns)
    dim_df = spark.range(997).toDF("key")
    with (
        setting("spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting("spark.sql.adaptive.enabled", "false"),
    ):
        assert largest_task_share(fact_df.join(dim_df, "key")) > 0.38
        assert largest_task_share(lookup(fact_df, dim_df, "key")) < 0.22


def test_lookup_distributes_duplicate_rows_from_single_file(spark, setting):
    fact_df = materialize(make_skewed_df(spark, 300_000).select("key").coalesce(1))
    assert has_stable_order(fact_df) and not has_stable_order(
        fact_df.repartition("key")
    )
    with (
        setting("spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting("spark.sql.adaptive.enabled", "false"),
    ):
        assert (
            largest_task_share(lookup(fact_df, spark.range(997).toDF("key"), "key"))
            < 0.22
        )


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("join", [lookup, expand])
def test_large_highly_compressed_table_is_not_broadcast(spark, output, join):
    # 720 MB of identical vectors compress to under 2 MB on disk.
    vectors_df = write_table(
        spark.range(300_000).withColumn("vector", lit([0.5] * 300)), output
    )
    assert (
        estimated_bytes(vectors_df) < 2e6 and 7.2e8 < measured_bytes(vectors_df) < 7.4e8
    )
    assert "Broadcast" not in get_physical_plan(
        join(spark.range(2_000_000), vectors_df, "id")
    )


def test_prefix_sum_distributes_skewed_group_with_tied_rows(spark, setting):
    df = make_skewed_df(spark, 6000, "NULL").selectExpr(
        "key", "if(key IS NULL, 1, id % 7) AS _tie"
    )
    snapshot_df, written_dfs = materialize(df), []
    with setting("spark.sql.adaptive.enabled", "false"), watching_writes(
        written_dfs.append
    ):
        totals_df = with_prefix_sum(
            snapshot_df, "before", col("_tie"), ["_tie"], within=["key"]
        )
        assert largest_task_share(written_dfs[0]) < 0.22
    window = (
        Window.partitionBy("key")
        .orderBy("_tie")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    assert_rows(
        totals_df, df.select("*", F.sum("_tie").over(window) - col("_tie")).collect()
    )


def test_plan_check_covers_materialized_dataframes(spark):
    with watching_writes(assert_scalable), pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


def test_only_large_underpartitioned_inputs_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        ensure_parallelism(spark.range(0, 100_000 * cores, 1, 1)).rdd.getNumPartitions()
        == cores
    )
    for df in (spark.range(0, 10, 1, 1), spark.range(0, 10**9, 1, cores)):
        assert ensure_parallelism(df) is df


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError):
        lookup(spark.range(1), spark.range(1), "id", "full")


def test_snapshot_writes_to_shared_dir_and_records_metrics(spark):
    snapshot = Snapshot(spark.range(10), largest=F.max("id"))
    assert (snapshot.rows, snapshot.metrics["largest"]) == (10, 9)
    shared_dir = urlparse(folders.get_shared_dir(spark)).path
    assert all(
        urlparse(file).path.startswith(shared_dir)
        for file in snapshot.frame.inputFiles()
    )


def test_materialize_and_release_removes_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*")
        }

    initial_files = list_shuffle_files()
    counts_df = materialize_and_release(
        make_skewed_df(spark, 3000).distinct().groupBy("key").count()
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files and len(counts_df.collect()) == 997


def test_only_temporary_snapshots_are_deleted(spark):
    retained_df = materialize(spark.range(3))
    with temporary_snapshots():
        temp_files = materialize(retained_df).inputFiles()
        temp_files += map_concurrently(spark, materialize, [retained_df])[
            0
        ].inputFiles()
    assert not any(folders.exists(spark, file) for file in temp_files)
    assert retained_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_must_be_configured_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_only_unshuffled_file_scans_have_stable_order(spark, setting, adaptive):
    snapshot_df = materialize(spark.range(9).toDF("StackExchange"))
    # Clusters truncate plan strings to save memory; shuffles must still be detected.
    with (
        setting("spark.sql.adaptive.enabled", adaptive),
        setting("spark.sql.maxPlanStringLength", "0"),
    ):
        assert not has_stable_order(snapshot_df.distinct())
        assert not has_stable_order(snapshot_df.union(snapshot_df.repartition(2)))
    assert has_stable_order(snapshot_df.filter("StackExchange > 1").union(snapshot_df))
