"""Running totals and forward fills per key that scale to heavily skewed keys.

A window partitioned by user or document sends that key's whole history to one task. Here large
keys are range-partitioned into slices of similar size using sampled boundaries. Each slice is
windowed independently, then combined with an aggregate of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inktrail.session import shuffle_partitions
from inktrail.sources.scratch import materialize

SLICES_PER_TASK = 32
MIN_ROWS_PER_SLICE = 100

# Limits the size of both broadcasts, and keeps the binary search within one codegen stage.
MAX_SLICES = 60_000


def with_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's slice index within its key (`_slice`) and whether the key is split (`_is_cut`).

    Boundaries are randomly sampled rows, a fixed number per task regardless of input size, so they
    can be broadcast. They only affect load balancing: any sample gives the same result.
    """
    num_slices = min(SLICES_PER_TASK * shuffle_partitions(df.sparkSession), MAX_SLICES)
    sort_key = F.struct(*order_by)
    slice_index = F.col("_slice")
    sampled = df.sample(
        fraction=num_slices / max(df.count(), num_slices * MIN_ROWS_PER_SLICE), seed=0
    )
    sorted_boundaries = F.sort_array(F.collect_set(sort_key)).alias("_cuts")
    boundaries = materialize(sampled.groupBy(*keys).agg(sorted_boundaries))

    # Binary search for the number of boundaries at or before the row, one bit per step.
    sliced = df.join(F.broadcast(boundaries), list(keys), "left").withColumn(
        "_slice", F.lit(0)
    )
    for bit in reversed(range(num_slices.bit_length())):
        reaches_boundary = F.get("_cuts", slice_index + (2**bit - 1)) <= sort_key
        sliced = sliced.withColumn(
            "_slice", slice_index + F.when(reaches_boundary, 2**bit).otherwise(0)
        )
    return sliced.withColumn("_is_cut", F.col("_cuts").isNotNull()).drop("_cuts")


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals and previous values per key, sorted ascending by `order_by`.

    `totals` are cumulative sums of a non-null value, including the current row. `previous` are the
    last non-null value on an earlier row. Keys must not be null. `df` is evaluated once and written
    to scratch space, so it should contain only the required columns.
    """
    totals, previous = totals or {}, previous or {}
    sliced = with_slices(materialize(df), keys, order_by)

    slice_aggregates = (
        sliced.filter("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(
            *[F.sum(value).alias(name) for name, value in totals.items()],
            *[
                F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by))).alias(
                    name
                )
                for name, value in previous.items()
            ],
        )
    )
    # There are at most two aggregate rows per boundary, so they can be broadcast as well.
    cumulative_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover = slice_aggregates.select(
        *keys,
        (F.col("_slice") + 1).alias("_slice"),
        F.struct(
            *[F.sum(name).over(cumulative_window).alias(name) for name in totals],
            *[
                F.last(name, ignorenulls=True).over(cumulative_window).alias(name)
                for name in previous
            ],
        ).alias("_carried"),
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    output_cols = {
        name: F.sum(value).over(running_window)
        + F.coalesce(f"_carried.{name}", F.lit(0))
        for name, value in totals.items()
    } | {
        name: F.coalesce(
            F.last(value, ignorenulls=True).over(preceding_window), f"_carried.{name}"
        )
        for name, value in previous.items()
    }
    joined = sliced.join(F.broadcast(carryover), [*keys, "_slice"], "left")
    return joined.withColumns(output_cols).drop("_slice", "_is_cut", "_carried")
