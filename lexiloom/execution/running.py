"""Distributed prefix sums over groups of any size.

A standard window function processes each group in a single task. Here the rows are instead
range-partitioned into roughly equal parts, and the group-level window processes only one subtotal
per partition and group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from lexiloom.execution.partitions import has_stable_order
from lexiloom.execution.snapshots import materialize
from lexiloom.functions.columns import unique_column_name


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of an integer ``value`` within each group.

    A value of 1 gives zero-based row numbers. Null keys form their own group, and ties in
    ``order_by`` are ordered arbitrarily. ``df`` is scanned twice, so materialize it first if it is
    expensive to compute.
    """
    tie_col, part_col, offset_col = (
        unique_column_name(df, name) for name in ("_tie", "_part", "_start")
    )
    # The tiebreaker must be deterministic across task retries.
    tiebreaker = (
        monotonically_increasing_id() if has_stable_order(df) else spark_partition_id()
    )
    partitioned = materialize(
        df.withColumn(tie_col, tiebreaker)
        .repartitionByRange(*within, *order_by, tie_col)
        .withColumn(tie_col, spark_partition_id())
        .withColumn(part_col, struct(tie_col, *within))
        .drop(tie_col)
    )
    group_by = [col(part_col)[key] for key in within] or [col(part_col).isNull()]
    offsets = (
        partitioned.groupBy(part_col)
        .agg(F.sum(value).alias(offset_col))
        .withColumn(
            offset_col,
            _exclusive_prefix_sum(col(offset_col), group_by, [col(part_col)[tie_col]]),
        )
    )
    total = col(offset_col) + _exclusive_prefix_sum(value, [part_col], order_by)
    return (
        partitioned.join(offsets, part_col)
        .withColumn(output_col, total)
        .drop(part_col, offset_col)
    )


def _exclusive_prefix_sum(
    value: Column, group_by: Sequence, order_by: Sequence
) -> Column:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))
