"""Detect benchmark contamination in a corpus using spaced seeds (Ma et al., 2002).

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it
tolerates substitutions there. Corpus seeds are joined to benchmark seeds. Each seed includes the
hashes of its surrounding words, which are compared after the join, so no text has to be shuffled.
"""

import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.llm.batches import (
    Batches,
    to_list_array,
    split_large_batches,
    sanitize_text,
)
from inktrail.llm.bloom import build_bloom_filter, probe_bloom_filter
from inktrail.llm.words import tokenize_alphanumeric, window_hashes
from inktrail.sources.scratch import materialize

# An overlap is a window of WINDOW_WORDS benchmark words that a document matches with at most
# MAX_SUBSTITUTIONS. Shorter items must match in full, with proportionally fewer substitutions.
WINDOW_WORDS = 16
MAX_SUBSTITUTIONS = 3
MIN_ITEM_WORDS = 8

# At least one of these masks matches every overlap, wherever its substitutions occur.
SEED_MASKS = ("1101111", "10111101", "11110011", "1110001011")

# Context word offsets relative to a seed's first word, covering every window that could contain it.
_CONTEXT_OFFSETS = range(min(map(len, SEED_MASKS)) - WINDOW_WORDS, WINDOW_WORDS)

_SEEDS_PER_BATCH = 50_000


def _extract_seeds(
    texts: DataFrame, filler: int, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Extract seeds and their `context` from each `text`, optionally filtered by `bloom_filter`.

    Context positions outside the text are padded with `filler`.
    """

    def hash_texts(batches: Batches) -> Batches:
        for batch in split_large_batches(batches):
            words = tokenize_alphanumeric(batch["text"])
            hashes, starts = words.spread_out(words.hashes(), WINDOW_WORDS, filler)
            for mask_index, mask in enumerate(SEED_MASKS):
                match_offsets = [
                    offset for offset, bit in enumerate(mask) if bit == "1"
                ]
                seeds = window_hashes(hashes, match_offsets) + np.uint64(mask_index)
                indices = (
                    probe_bloom_filter(bloom_filter.value, seeds)
                    if bloom_filter
                    else np.arange(len(seeds))
                )
                for chunk in np.array_split(
                    indices, len(indices) // _SEEDS_PER_BATCH + 1
                ):
                    row_indices = np.maximum(starts.searchsorted(chunk, "right") - 1, 0)
                    positions = chunk - starts[row_indices]
                    lengths = words.lengths[row_indices]
                    context = hashes.take(
                        chunk[:, None] + _CONTEXT_OFFSETS, mode="clip"
                    ).astype(np.int32)
                    columns = {
                        "id": batch["id"].take(row_indices),
                        "n_words": lengths,
                        "position": positions,
                        "seed": seeds[chunk].view(np.int64),
                        "context": to_list_array(
                            context.ravel(), np.full(len(chunk), len(_CONTEXT_OFFSETS))
                        ),
                    }
                    in_bounds = (positions >= 0) & (positions + len(mask) <= lengths)
                    yield pa.record_batch(columns).filter(in_bounds)

    id_type = dict(texts.dtypes)["id"]
    schema = f"id {id_type}, n_words bigint, position bigint, seed bigint, context array<int>"
    return texts.mapInArrow(hash_texts, schema)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Find all overlaps between documents and benchmark items, with no false negatives.

    Returns one row per `doc_id`, `item_id` and alignment. `first_word` and `last_word` are the
    zero-based bounds of the match in the document, and `best_match` is the highest number of
    matching words in one window. Case, punctuation and whitespace are ignored.

    Null and empty texts never match. Neither do items shorter than `MIN_ITEM_WORDS` words, which
    could match by chance. Duplicate rows do not affect the result, and other columns are ignored.
    """

    def select_id_and_text(df: DataFrame, id_col: str) -> DataFrame:
        return df.select(F.col(id_col).alias("id"), sanitize_text(text).alias("text"))

    has_min_words = F.col("n_words") >= MIN_ITEM_WORDS
    item_seeds = materialize(
        _extract_seeds(select_id_and_text(benchmark, item_key), filler=1).filter(
            has_min_words
        )
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        build_bloom_filter(item_seeds, "seed")
    )
    hits = (
        _extract_seeds(select_id_and_text(docs, key), 0, bloom_filter)
        .alias("doc")
        .join(item_seeds.alias("item"), "seed")
    )

    # Bit i of `agreement` is set if both contexts have the same word at position i.
    doc_context = F.col("doc.context")
    item_context = F.col("item.context")
    match_bits = [
        F.when(doc_context[i] == item_context[i], 2**i).otherwise(0)
        for i in range(len(_CONTEXT_OFFSETS))
    ]
    window_size = F.least("item.n_words", F.lit(WINDOW_WORDS))
    window_masks = F.lit(
        [
            (2**WINDOW_WORDS - 1) << shift
            for shift in range(len(_CONTEXT_OFFSETS) - WINDOW_WORDS + 1)
        ]
    )
    match_mask = F.col("agreement").bitwiseAND(F.col("window"))
    lowest_bit = F.bit_count(match_mask.bitwiseXOR(match_mask - 1)) - 1
    highest_bit = F.length(F.bin(match_mask)) - 1
    return (
        hits.select(
            F.col("doc.id").alias("doc_id"),
            F.col("item.id").alias("item_id"),
            (F.col("doc.position") - F.col("item.position")).alias("alignment"),
            (F.col("doc.position") + _CONTEXT_OFFSETS.start).alias("origin"),
            (
                window_size - F.floor(window_size * MAX_SUBSTITUTIONS / WINDOW_WORDS)
            ).alias("needed"),
            reduce(operator.add, match_bits).alias("agreement"),
        )
        .withColumn("window", F.explode(window_masks))
        .filter(F.bit_count(match_mask) >= F.col("needed"))
        .groupBy("doc_id", "item_id", "alignment")
        .agg(
            F.min(F.col("origin") + lowest_bit).alias("first_word"),
            F.max(F.col("origin") + highest_bit).alias("last_word"),
            F.max(F.bit_count(match_mask)).alias("best_match"),
        )
        .drop("alignment")
    )


def drop_contaminated(
    docs: DataFrame, overlaps: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Drop the rows of `docs` whose key appears in `overlaps`, keeping all columns.

    The keys are materialized first so that Spark knows their size and can broadcast a small set.
    """
    contaminated_ids = materialize(overlaps.select("doc_id").distinct())
    return docs.join(
        contaminated_ids, docs[key].eqNullSafe(contaminated_ids["doc_id"]), "left_anti"
    )
