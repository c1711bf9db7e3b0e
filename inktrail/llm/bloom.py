"""A blocked Bloom filter, built with Spark and probed with NumPy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_ENTRY = 256

# Cap at 64 MB so the filter can always be broadcast. Overfilling only adds false positives.
MAX_BLOCKS = 2**23

# The top bits of a hash select a 64-bit block; the 6-bit field at each offset selects a bit in it.
_HASH_BIT_OFFSETS = (17, 23, 29, 35)


def build_bloom_filter(df: DataFrame, hash_col: str) -> np.ndarray:
    """Build a Bloom filter from a column of uniformly distributed 64-bit hashes."""
    target_blocks = max(df.count() * BITS_PER_ENTRY // 64, 2)
    n_blocks = min(2 ** (target_blocks - 1).bit_length(), MAX_BLOCKS)
    block = F.shiftrightunsigned(hash_col, 65 - n_blocks.bit_length()).alias("block")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {offset}) & 63))"
        for offset in _HASH_BIT_OFFSETS
    )
    block_masks = (
        df.groupBy(block).agg(F.bit_or(F.expr(mask_sql)).alias("bits")).toArrow()
    )
    blocks = np.zeros(n_blocks, np.int64)
    blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
    return blocks.view(np.uint64)


def probe_bloom_filter(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that may be in the filter. There are no false negatives."""
    masks = blocks[(hashes >> np.uint64(65 - len(blocks).bit_length())).view(np.int64)]
    indices = np.flatnonzero(masks)
    for offset in _HASH_BIT_OFFSETS:
        indices = indices[
            masks[indices] >> (hashes[indices] >> np.uint64(offset) & np.uint64(63)) & 1
            == 1
        ]
    return indices


def bloom_filter_join(probe_df: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Inner join on `key`, filtering out most unmatched `probe_df` rows before the shuffle."""
    key_hash = F.xxhash64(key).alias("hashed")
    bloom_filter = probe_df.sparkSession.sparkContext.broadcast(
        build_bloom_filter(build_df.select(key_hash), "hashed")
    )

    @F.arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        is_candidate = np.zeros(len(hashes), bool)
        is_candidate[
            probe_bloom_filter(bloom_filter.value, hashes.to_numpy().view(np.uint64))
        ] = True
        return pa.array(is_candidate)

    return probe_df.filter(might_contain(key_hash)).join(build_df, key)
