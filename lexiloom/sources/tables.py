"""Schemas, readers and writers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lexiloom.catalog import MODELLED_RELATIONS
from lexiloom.execution.folders import join_path, require_new_path
from lexiloom.functions.columns import named

NUMBERED_LINES_SCHEMA = "line_no bigint, line string"
_PAIR_ROWS_SCHEMA = (
    "row_no bigint, split string, source_name string, destination_name string, "
    + (", ".join(f"{relation} string" for relation in MODELLED_RELATIONS))
)

SCHEMAS = {
    # Raw lines from a graph dump and a word-vector file. Line numbers are unique.
    "dump_lines": NUMBERED_LINES_SCHEMA,
    "vector_lines": NUMBERED_LINES_SCHEMA,
    # The unfiltered graph. Type codes and node ids are unique; edges sharing an id are duplicates.
    "relation_types": "type_code bigint, relation_name string, extended_name string, info string",
    "graph_nodes": "node_id bigint, node_name string, node_type bigint, weight double",
    "graph_edges": (
        "edge_id bigint, source_id bigint, destination_id bigint, type_code bigint, weight double"
    ),
    # Pair datasets: with string labels, with labels and both reduced word vectors, and as raw JSON.
    "pair_rows": _PAIR_ROWS_SCHEMA,
    "feature_rows": (
        f"{_PAIR_ROWS_SCHEMA}, source_features array<double>, destination_features array<double>"
    ),
    "feature_lines": "line_no bigint, split string, line string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return join_path(data_dir, f"{name}.parquet")


def is_parquet_path(path: object) -> bool:
    """Return whether ``path`` refers to a Parquet table, based on its extension."""
    return isinstance(path, str) and path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    spark = frame.sparkSession
    require_new_path(spark, path)
    frame.write.parquet(path, partitionBy=partition_by)
    stored_df = spark.read.schema(frame.schema).parquet(path)
    return stored_df.select(*map(named, frame.columns)) if partition_by else stored_df
