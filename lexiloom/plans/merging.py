"""Upsert edges from a newer dump into a stored edge table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from lexiloom.plans.loading import parse_and_validate_dump
from lexiloom.plans.results import JobResult
from lexiloom.sources.dump import EDGE, as_edges, latest
from lexiloom.sources.tables import SCHEMAS, table_path, write_table
from lexiloom.sources.versions import VersionedFolder

_VALUE_COLUMNS = ("source_id", "destination_id", "type_code", "weight")


def upsert_edges(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, returning one row per ``edge_id``.

    ``status`` is ``inserted``, ``updated``, ``confirmed`` (equal on both sides) or ``untouched``.
    Both sides are deduplicated on the join key first, so the join has no key skew and needs no
    additional shuffle.
    """
    old_edges = existing.dropDuplicates(["edge_id"]).select(
        "edge_id", struct(*_VALUE_COLUMNS).alias("old")
    )
    new_edges = latest(incoming, "edge_id").select(
        "edge_id", struct(*_VALUE_COLUMNS).alias("new")
    )
    status = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "untouched")
        .when(col("old") == col("new"), "confirmed")
        .otherwise("updated")
    )
    merged = old_edges.join(new_edges, "edge_id", "full").withColumn(
        "edge", coalesce("new", "old")
    )
    return merged.select("edge_id", "edge.*", status.alias("status"))


def merge_dump_edges(
    spark: SparkSession,
    edges_path: str,
    dump_path: str,
    output_dir: str,
    strict: bool = False,
) -> JobResult:
    """Merge a dump with the Parquet table at ``edges_path`` into a new version under ``output_dir``.

    The input and earlier versions are not modified. An interrupted merge does not change the
    result of ``get_latest_edges_path`` and is safe to retry.
    """
    existing = spark.read.schema(SCHEMAS["graph_edges"]).parquet(edges_path)
    with VersionedFolder(spark, output_dir).new_version() as version_dir:
        validated = parse_and_validate_dump(
            spark, dump_path, version_dir, [EDGE], strict
        )
        merged = upsert_edges(existing, as_edges(validated.accepted(EDGE)))
        return JobResult(
            write_table(merged, table_path(version_dir, "graph_edges")),
            validated.rejected,
        )


def get_latest_edges_path(spark: SparkSession, output_dir: str) -> str | None:
    """Return the path of the latest committed edge table, or ``None`` if there is none."""
    version_dir = VersionedFolder(spark, output_dir).current()
    return version_dir and table_path(version_dir, "graph_edges")
