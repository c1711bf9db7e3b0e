"""Skew-tolerant deduplication, top-k selection and joins by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("picked")
    )
    return deduplicated.select(*keys, "picked.*")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return each key's first row by `order_by`, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return each key's last row by `order_by`, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Return each key's first `k` rows by `order_by`, numbered from 1 in `rank_col`.

    Spark applies the limit inside every task before the shuffle (`WindowGroupLimit`), so the
    window of a hot key receives at most `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup` of any size.

    Adaptive query execution broadcasts a small lookup, and otherwise splits the skewed partitions
    of `df`. It will not split them when an aggregation before or after the join shares the join's
    partitioning. Adding a hash of the keys as an extra join key prevents that sharing.
    """
    key_hash = F.xxhash64(*keys)
    hashed_df = df.withColumn("_key_hash", key_hash)
    hashed_lookup = lookup.withColumn("_key_hash", key_hash)
    return hashed_df.join(hashed_lookup, ["_key_hash", *keys], how).drop("_key_hash")


def join_without_broadcast(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `join_lookup`, but never broadcast. `lookup` should have few rows per key.

    Every broadcast passes through the driver. Spark limits their size but not their number, so an
    iterative job would send its whole state to the driver on every iteration. The key hash appears
    only in the join condition, so it adds nothing to the shuffled rows.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    same_hash = F.xxhash64(*keys) == F.xxhash64(*lookup_keys.values())
    same_keys = [
        F.col(key) == F.col(lookup_key) for key, lookup_key in lookup_keys.items()
    ]
    renamed = lookup.withColumnsRenamed(lookup_keys).hint("shuffle_hash")
    return df.join(renamed, [same_hash, *same_keys], how).drop(*lookup_keys.values())


def filter_new_rows(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `incoming` rows whose unique key is absent from a much larger `stored` table.

    A semi join first narrows the stored keys to the incoming ones. If the batch is small enough for
    Spark to broadcast its keys, `stored` is only scanned and never shuffled.
    """
    existing_keys = stored.select(*keys).join(
        incoming.select(*keys), list(keys), "left_semi"
    )
    return incoming.join(existing_keys, list(keys), "left_anti")
