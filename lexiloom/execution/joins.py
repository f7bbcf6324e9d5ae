"""Equi-joins that handle skewed join keys by broadcasting or salting.

A lexical graph has hubs: a single word may be the destination of a third of all edges. Each join
here first checks whether its right side is small enough to broadcast. If not, it samples for hot
keys, salts their rows across several buckets and replicates the matching rows of the other side to
each bucket. Sampling affects only partitioning, never the join result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from lexiloom.catalog import ENDPOINTS
from lexiloom.execution.literals import literal_table
from lexiloom.execution.partitions import (
    estimated_bytes,
    has_stable_order,
    shuffle_partitions,
)
from lexiloom.execution.snapshots import measured_bytes
from lexiloom.functions.columns import named

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 5
# Target size of a salt bucket, as a fraction of an average shuffle partition.
SLICE_SHARE = 1 / 8
# Any other key has under 0.1% of the rows; adaptive query execution handles the remaining skew.
MAX_HOT_KEYS = 1000

Keys = str | Sequence[str]


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether a table's rows, in memory, are within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate rests on compressed files and may be hundreds of times too low, so a table that
    passes it is measured as well.
    """
    return _estimate_fits_broadcast(df) and measured_bytes(df) <= _broadcast_threshold(
        df
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if Spark's size estimate would otherwise trigger a broadcast."""
    return df.hint("merge") if _estimate_fits_broadcast(df) else df


def size_fits_broadcast(df: DataFrame, size: int) -> bool:
    """Like ``fits_broadcast``, but use a known upper bound in bytes to avoid a table scan."""
    return size <= _broadcast_threshold(df)


class LookupJoin:
    """A join strategy for ``facts``, chosen once and reusable for tables similar to ``dimension``.

    The dimension should have few rows per key. Sampling requires an extra scan of the join keys in
    ``facts``; if that would recompute a shuffle, materialize ``facts`` first or pass its upstream
    DataFrame as ``sample``. Set ``grows`` if the dimension scales with the fact table. This
    disables broadcasting so that the plan is the same at every data size.
    """

    def __init__(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        on: Keys,
        sample: DataFrame | None = None,
        grows: bool = False,
    ):
        self._keys = _as_list(on)
        self._broadcast = not grows and fits_broadcast(dimension)
        self._hot = None
        if not self._broadcast:
            self._hot = _HotKeys.find(
                facts if sample is None else sample, self._keys, "_slice"
            )
        self._facts = self._hot.deal(facts) if self._hot else facts

    def join(self, dimension: DataFrame, how: str = "inner") -> DataFrame:
        """Join the fact table to a dimension no larger than the one used to choose the strategy."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be a {how} join")
        if self._hot:
            join_keys = [*self._keys, self._hot.column]
            lookup_df = disable_broadcast(self._hot.copy(dimension))
            return self._facts.join(lookup_df, join_keys, how).drop(self._hot.column)
        lookup_df = (
            broadcast(dimension) if self._broadcast else disable_broadcast(dimension)
        )
        return self._facts.join(lookup_df, self._keys, how)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Keys,
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with few rows per key."""
    return LookupJoin(facts, dimension, on, sample).join(dimension, how)


def lookup_endpoints(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    sample: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join ``dimension`` to both endpoints of each edge or pair.

    Each column of ``dimension`` is added with a ``source_`` and a ``destination_`` prefix, so a
    dimension ``(id, name)`` with ``key="id"`` adds ``source_name`` and ``destination_name``.

    For wide values such as vectors, set ``num_partitions`` high enough for each partition of the
    dimension to fit in task memory. This gives the same result with less shuffled data.
    """
    sample = facts if sample is None else sample
    if num_partitions and not fits_broadcast(dimension):
        return _lookup_wide_endpoints(
            facts, dimension, key, how, sample, num_partitions
        )
    joined = facts
    if not fits_broadcast(dimension) and has_stable_order(facts):
        # A row ID lets duplicate rows get different salts after the first join shuffles them.
        joined = facts.withColumn("_position", monotonically_increasing_id())
    for endpoint in ENDPOINTS:
        lookup_df = dimension.toDF(
            *[f"{endpoint}_{column}" for column in dimension.columns]
        )
        strategy = LookupJoin(joined, dimension, f"{endpoint}_{key}", sample)
        joined = strategy.join(lookup_df, how)
    return joined.drop("_position")


def _lookup_wide_endpoints(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    sample: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Join both endpoints using a single shuffle of the dimension, cheaper endpoint first.

    Each row's first-endpoint values are shuffled to the partition of its second endpoint. The first
    join is a sort-merge join, so duplicate values sent to one partition are adjacent and compress
    to little more than a single copy. The second is a shuffled hash join, which holds only one
    dimension partition in memory per task and streams the wide rows without sorting them.
    """
    source, destination = (col(f"{endpoint}_{key}") for endpoint in ENDPOINTS)
    endpoint_keys = sample.select(explode(array(source, destination)).alias(key))
    hot_keys = _HotKeys.find(endpoint_keys, [key], "_slice")
    keys = [key, hot_keys.column] if hot_keys else [key]
    dim_df = (hot_keys.copy(dimension) if hot_keys else dimension).repartition(
        num_partitions, *keys
    )
    value_columns = dimension.drop(key).columns

    def swap_if_reversed(a: Column, b: Column) -> list[Column]:
        source_first = col("_source_first")
        return [when(source_first, a).otherwise(b), when(source_first, b).otherwise(a)]

    def join_endpoint(
        rows: DataFrame, endpoint: Column, prefix: str, hint: str
    ) -> DataFrame:
        left = rows.withColumn(key, endpoint)
        right = dim_df.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in value_columns}
        )
        return (
            (hot_keys.deal(left) if hot_keys else left)
            .join(right.hint(hint), keys, how)
            .drop(*keys)
        )

    first_key, second_key = swap_if_reversed(source, destination)
    joined = facts.withColumn(
        "_source_first",
        _should_join_first(source, destination, num_partitions, hot_keys),
    )
    joined = join_endpoint(joined, first_key, "_first", "merge")
    joined = join_endpoint(joined, second_key, "_second", "shuffle_hash")
    endpoint_columns = [
        column.alias(f"{endpoint}_{name}")
        for name in value_columns
        for endpoint, column in zip(
            ENDPOINTS,
            swap_if_reversed(named(f"_first_{name}"), named(f"_second_{name}")),
        )
    ]
    return joined.select(*map(named, facts.columns), *endpoint_columns)


def _should_join_first(
    key_a: Column, key_b: Column, num_partitions: int, hot_keys: "_HotKeys | None"
) -> Column:
    """Return whether to join ``key_a`` first and shuffle its values to the partition of ``key_b``.

    Hot keys are joined first because their values are shared by the most rows. Otherwise, treat the
    partitions as a ring and choose the order with the shorter forward distance, so that each value
    is sent to only about half of the partitions.
    """

    def partition_id(key: Column) -> Column:
        # Match the partition that ``repartition`` assigns to the key's first salt bucket.
        return pmod(F.hash(key, lit(0)) if hot_keys else F.hash(key), num_partitions)

    def shuffle_cost(from_key: Column, to_key: Column) -> Column:
        distance = pmod(partition_id(to_key) - partition_id(from_key), num_partitions)
        return (
            when(hot_keys.contains(from_key), -1).otherwise(distance)
            if hot_keys
            else distance
        )

    forward_cost = shuffle_cost(key_a, key_b)
    reverse_cost = shuffle_cost(key_b, key_a)
    return when(forward_cost == reverse_cost, key_a <= key_b).otherwise(
        forward_cost < reverse_cost
    )


def expand(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Inner-join two tables that may both be skewed, e.g. when extending paths by one edge."""
    keys = _as_list(on)
    if fits_broadcast(right):
        return left.join(broadcast(right), keys)
    if fits_broadcast(left):
        return broadcast(left).join(right, keys)
    hot_left = _HotKeys.find(left, keys, "_left_slice")
    hot_right = _HotKeys.find(right, keys, "_right_slice")
    if hot_left:
        left = hot_left.deal(left)
        right = hot_left.copy(right)
    if hot_right:
        left = hot_right.copy(left)
        right = hot_right.deal(right)
    salts = [hot_keys.column for hot_keys in (hot_left, hot_right) if hot_keys]
    return (
        disable_broadcast(left)
        .join(disable_broadcast(right), keys + salts)
        .drop(*salts)
    )


def is_hot_key(df: DataFrame, key: str, rows: int) -> Column:
    """Flag the most frequent keys, up to ``MAX_HOT_KEYS``, whose estimated count exceeds ``rows``.

    Null is treated as a key, and the flag is never null.
    """
    sampled = df.select(xxhash64(key).alias("key")).sample(SAMPLE_FRACTION, seed=0)
    frequent_keys = (
        sampled.groupBy("key").count().filter(col("count") > rows * SAMPLE_FRACTION)
    )
    top_keys = frequent_keys.orderBy(desc("count"), "key").take(MAX_HOT_KEYS)
    return xxhash64(key).isin([row.key for row in top_keys])


class _HotKeys:
    """A table's most frequent keys, up to ``MAX_HOT_KEYS``, and the salt bucket count for each."""

    def __init__(
        self, salt_counts: DataFrame, key_types: list[tuple[str, str]], salt_column: str
    ):
        self._slice_counts = salt_counts
        self._key_types = key_types
        self.column = salt_column

    @classmethod
    def find(
        cls, df: DataFrame, keys: list[str], salt_column: str
    ) -> "_HotKeys | None":
        keys_df = df.select(*keys)
        sampled = keys_df.sample(SAMPLE_FRACTION, seed=0).select(
            xxhash64(*keys).alias("key")
        )
        counts = sampled.rollup("key").count().orderBy(desc("count"), "key")
        top_counts = dict(counts.take(MAX_HOT_KEYS + 1))
        sample_size = top_counts.pop(None, 0)
        rows_per_bucket = sample_size / shuffle_partitions(df) * SLICE_SHARE
        hot_keys = [
            (key, math.ceil(count / rows_per_bucket))
            for key, count in top_counts.items()
            if count > max(rows_per_bucket, MIN_SAMPLED_ROWS)
        ]
        if not hot_keys:
            return None
        salt_counts = literal_table(
            df.sparkSession, hot_keys, "_key bigint, _slices int"
        )
        return cls(salt_counts, keys_df.dtypes, salt_column)

    def contains(self, *key: Column | str) -> Column:
        """Return whether a key is hot (never null). Its types must match the sampled key types."""
        return xxhash64(*key).isin(
            [row["_key"] for row in self._slice_counts.collect()]
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Add a salt column that assigns each row to one of its key's buckets.

        The salt must be deterministic across task retries, so row position is used only when row
        order is stable. Otherwise it is derived from the partition ID and the row's scalar values,
        which spreads duplicate rows less evenly.
        """
        if has_stable_order(df):
            hash_inputs = [monotonically_increasing_id()]
        else:
            scalars = [
                named(f.name) for f in df.schema if isinstance(f.dataType, AtomicType)
            ]
            hash_inputs = [spark_partition_id(), *scalars]
        salt = pmod(xxhash64(*hash_inputs), "_slices").cast("int")
        return self._with_slice_counts(df).withColumn(self.column, salt).drop("_slices")

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all salt buckets of its key."""
        all_salts = explode(sequence(lit(0), col("_slices") - 1))
        return (
            self._with_slice_counts(df)
            .withColumn(self.column, all_salts)
            .drop("_slices")
        )

    def _with_slice_counts(self, df: DataFrame) -> DataFrame:
        # Equal values of different types hash differently, so cast both sides to the sampled types.
        key_hash = xxhash64(
            *[col(name).try_cast(dtype) for name, dtype in self._key_types]
        )
        keyed = df.withColumn("_key", key_hash)
        joined = keyed.join(broadcast(self._slice_counts), "_key", "left")
        return joined.withColumn("_slices", coalesce("_slices", lit(1))).drop("_key")


def _estimate_fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= _broadcast_threshold(df)


def _broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
