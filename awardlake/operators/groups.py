"""Skew-safe group aggregates and prefix sums, for groups too large for one task.

A window or join on the unsalted key would send an entire group to a single task, and one hot key
can account for a third of the rows.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlake.sources.scratch import materialize

# Maximum number of tasks that one group is spread across.
SALT_BUCKETS = 4096


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    right = right.withColumnsRenamed({key: f"right_{key}" for key in keys})
    join_condition = reduce(
        and_, [F.col(key).eqNullSafe(F.col(f"right_{key}")) for key in keys]
    )
    return left.join(right, join_condition, how).drop(*[f"right_{key}" for key in keys])


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    spread_by: str,
) -> DataFrame:
    """Add ``agg_func(value)`` over each row's group, using salted aggregation. The keys must not be null.

    ``agg_func`` must be able to merge its own partial results, as ``min``, ``max`` and ``sum`` do. The
    salt is derived from ``spread_by``, which must vary within a group. ``df`` is scanned twice.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(SALT_BUCKETS))
    )
    partial_agg_df = salted_df.groupBy(*keys, "salt").agg(
        agg_func(value).alias(output_col)
    )
    final_agg_df = partial_agg_df.withColumn(
        output_col, agg_func(F.col(output_col)).over(Window.partitionBy(*keys))
    )
    return salted_df.join(final_agg_df, [*keys, "salt"]).drop("salt")


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add the exclusive prefix sum of each of ``sum_exprs`` within a group, in ascending ``order_by`` order.

    Rows are range-partitioned evenly regardless of group, and each partition is offset by the sum
    of the preceding ones. ``order_by`` must be unique within a group, and the keys must not be null.
    """
    partitioned_df = df.withColumns(dict(sum_exprs)).repartitionByRange(
        *keys, *order_by
    )
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned_df = materialize(
        partitioned_df.withColumn("range", F.spark_partition_id()), "ranges"
    )

    def sum_preceding(name: str, window) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(name)

    group_window = Window.partitionBy(*keys).orderBy("range")
    range_window = Window.partitionBy(*keys, "range").orderBy(*order_by)
    offsets_df = (
        partitioned_df.groupBy(*keys, "range")
        .agg(*[F.sum(name).alias(name) for name in sum_exprs])
        .select(
            *keys,
            "range",
            *[
                sum_preceding(name, group_window).alias(f"{name}_start")
                for name in sum_exprs
            ],
        )
    )
    return (
        partitioned_df.join(offsets_df, [*keys, "range"])
        .withColumns(
            {
                name: F.col(f"{name}_start") + sum_preceding(name, range_window)
                for name in sum_exprs
            }
        )
        .select(*df.columns, *sum_exprs)
    )
