"""Shard a corpus by Hilbert curve clustering on its metadata columns.

Rows that are close on the curve are close in every dimension. Each shard therefore has a small
bounding box, and a reader that filters on any dimension can skip most files. Only built-in Spark
functions are used.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.llm.ranking import private_name, with_rank
from inktrail.operators.ordered import with_running_values


def _quantile_boundaries(
    values: DataFrame, n_rows: int, n_buckets: int
) -> list[list[tuple]]:
    """Return (minimum value, bucket index) for every non-empty bucket of each column.

    Buckets are exact quantiles over all rows, and each value is bucketed by its midrank. Any
    sortable column is supported, and at most `n_buckets` values per column are collected.
    """
    cols = values.columns
    counts = values.groupingSets([[name] for name in cols], *cols).agg(
        F.grouping_id().alias("dimension"), F.count("*").alias("n")
    )
    ranked = with_running_values(
        counts, ["dimension"], cols, totals={"through": F.col("n")}
    )
    bucket = F.floor((F.col("through") - F.col("n") / 2) / n_rows * n_buckets).alias(
        "cell"
    )
    boundaries = ranked.groupBy(bucket).agg(*[F.min(name).alias(name) for name in cols])
    rows = sorted(boundaries.collect(), key=lambda row: row.cell)
    return [
        [(row[name], row.cell) for row in rows if row[name] is not None]
        for name in cols
    ]


def _find_bucket(value: Column, boundaries: list[tuple]) -> Column:
    """Binary search for the last bucket with a lower bound <= `value`. Null maps to the first."""
    if len(boundaries) <= 1:
        return F.lit(boundaries[0][1] if boundaries else 0).cast("long")
    mid = len(boundaries) // 2
    upper = _find_bucket(value, boundaries[mid:])
    lower = _find_bucket(value, boundaries[:mid])
    return F.when(value >= F.lit(boundaries[mid][0]), upper).otherwise(lower)


def _get_bit(value: Column, position: int) -> Column:
    return F.shiftright(value, position).bitwiseAND(1)


def with_hilbert_index(
    df: DataFrame, coords: Sequence[Column], bits: int, output_col: str
) -> DataFrame:
    """Add the Hilbert curve index of a point whose coordinates have `bits` bits each.

    Uses Skilling's transform (2004). Each swap is a separate projection, because a single
    expression would double in size at every step. For the same reason, the coordinates come from a
    generator: constant coordinates would otherwise be inlined into that expression.
    """
    axis_cols = [private_name("axis") for _ in coords]
    axes = [F.col(axis) for axis in axis_cols]
    point = F.struct(
        *[coord.cast("long").alias(axis) for axis, coord in zip(axis_cols, coords)]
    )
    df = df.select("*", F.inline(F.array(point)))
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for axis_col, axis in zip(axis_cols, axes):
            is_set = _get_bit(axis, level)
            swap_mask = axes[0].bitwiseXOR(axis).bitwiseAND((1 - is_set) * low_mask)
            first_axis = axes[0].bitwiseXOR(swap_mask.bitwiseOR(is_set * low_mask))
            df = df.withColumns(
                {axis_col: axis.bitwiseXOR(swap_mask), axis_cols[0]: first_axis}
            )

    # Interleaving the bits of the axes gives the Gray-coded index.
    gray_bits = [
        _get_bit(axis, level) for level in range(bits) for axis in reversed(axes)
    ]
    shifted = [F.shiftleft(bit, position) for position, bit in enumerate(gray_bits)]
    df = df.withColumn(output_col, reduce(lambda a, b: a.bitwiseOR(b), shifted)).drop(
        *axis_cols
    )
    for i in range((len(gray_bits) - 1).bit_length()):
        df = df.withColumn(
            output_col, F.col(output_col).bitwiseXOR(F.shiftright(output_col, 2**i))
        )
    return df


def assign_hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    *,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 6,
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard`, and `slot`, the zero-based row number in the shard.

    Each dimension is split into `2**bits` buckets with roughly equal row counts; nulls sort first.
    Rows are sorted by curve index, with `ties` as tiebreakers, and split into contiguous shards
    whose row counts differ by at most one. A skewed Hilbert cell can span several shards.

    Duplicate rows are kept and get adjacent slots. With fewer rows than shards, some shards are
    empty. Input columns pass through one shuffle; any named like an output column are overwritten.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "Sharding needs at least one shard and a curve index of 1 to 63 bits"
        )
    n_rows = max(docs.count(), 1)
    values = docs.select(
        *[F.col(name).alias(f"value_{i}") for i, name in enumerate(dimensions)]
    )
    boundaries = _quantile_boundaries(values, n_rows, 2**bits)
    coords = [
        _find_bucket(F.col(name), bounds)
        for name, bounds in zip(dimensions, boundaries)
    ]
    indexed = with_hilbert_index(docs, coords, bits, "curve_index")
    ranked = with_rank(indexed, ["curve_index", *ties], "slot")
    sharded = ranked.withColumn("shard", F.expr(f"int(slot * {n_shards} div {n_rows})"))
    shard_start = F.expr(f"(shard * {n_rows}L + {n_shards - 1}) div {n_shards}")
    return sharded.withColumn("slot", F.col("slot") - shard_start)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet file per shard to a new directory, with rows sorted by slot."""
    sorted_df = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count and the per-dimension min/max used for data skipping."""
    ranges = [
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *ranges)
