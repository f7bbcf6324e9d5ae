"""Read and write train/test datasets: one directory per split on disk, one DataFrame in Spark."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lexiloom.catalog import SPLITS
from lexiloom.execution.folders import join_path, require_new_path
from lexiloom.execution.threads import map_concurrently

# A directory containing ``train`` and ``test``, or a mapping from split name to path.
SplitPaths = str | Mapping[str, str]


def resolve_split_paths(location: SplitPaths) -> dict[str, str]:
    """Return the path of each split."""
    if isinstance(location, Mapping):
        return dict(location)
    return {split: join_path(location, split) for split in SPLITS}


def read_splits(location: SplitPaths, read_fn: Callable[[str], DataFrame]) -> DataFrame:
    """Read and union all splits, adding a ``split`` column with each row's split name."""
    split_dfs = [
        read_fn(path).select(lit(split).alias("split"), "*")
        for split, path in resolve_split_paths(location).items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), split_dfs
    )


def write_splits(
    df: DataFrame,
    location: SplitPaths,
    write_fn: Callable[[DataFrame, str], None],
    single_file: bool = False,
) -> None:
    """Write each split to a new directory, dropping the ``split`` column.

    ``df`` is evaluated once per split, so materialize it first to avoid recomputation.
    """
    spark: SparkSession = df.sparkSession
    paths = resolve_split_paths(location)
    for path in paths.values():
        require_new_path(spark, path)

    def write_split(split: str) -> None:
        split_df = df.filter(col("split") == split).drop("split")
        write_fn(
            to_single_partition(split_df) if single_file else split_df, paths[split]
        )

    map_concurrently(spark, write_split, paths)


def to_single_partition(df: DataFrame) -> DataFrame:
    """Repartition to a single partition for small exports. Upstream stages stay parallel."""
    return df.repartition(1)
