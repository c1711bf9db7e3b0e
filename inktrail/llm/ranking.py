"""Assign global row numbers without shuffling all rows to a single partition."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inktrail.sources.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def private_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().hex}"


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col` with unique, consecutive, zero-based row numbers ordered by `order_by`.

    Rows are range-partitioned, sorted and written once. Only one offset per partition is broadcast.
    """
    row_id, part_id, shift = map(private_name, ("place", "partition", "shift"))
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(sorted_df.withColumn(row_id, F.monotonically_increasing_id()))
    indexed = indexed.withColumn(part_id, F.shiftright(row_id, _ROW_BITS))
    sizes = indexed.groupBy(part_id).agg(
        F.count("*").alias("size"), F.min(row_id).alias("first")
    )
    n_preceding = F.sum("size").over(Window.orderBy(part_id)) - F.col("size")
    shifts = sizes.select(part_id, (n_preceding - F.col("first")).alias(shift))
    joined = indexed.join(F.broadcast(shifts), part_id)
    return joined.withColumn(output_col, F.col(row_id) + F.col(shift)).drop(
        row_id, part_id, shift
    )
