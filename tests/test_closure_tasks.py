"""Check that transitive closure task sizes stay bounded as the hierarchy grows."""

from lexiloom.execution import partitions
from lexiloom.graph.hierarchy import transitive_closure
from tests.costs import measuring


def test_task_count_scales_with_path_count(spark, setting, monkeypatch):
    monkeypatch.setattr(partitions, "_MOST_TASK_BYTES", 256 * 1024, raising=False)
    edges = spark.range(15_000).filter("id % 3 < 2").selectExpr("id", "id + 1")
    with (
        setting("spark.sql.shuffle.partitions", "1"),
        setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"),
        measuring(spark) as metrics,
    ):
        hop_counts = transitive_closure(edges).groupBy("hops").count().collect()
    assert dict(hop_counts) == {1: 10_000, 2: 5000}
    assert metrics.task_rows < 6000
