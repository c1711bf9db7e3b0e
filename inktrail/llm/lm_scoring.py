"""Train a maximum-entropy language model on a corpus and score texts with it.

Spark computes exact counts of all training words, and the most frequent form the vocabulary. The
vocabulary and hashed weights have a fixed size, so both can be broadcast. Out-of-vocabulary (OOV)
words share one symbol and split its probability according to their counts, which stay in a table
and are joined when needed.

Training uses iterative parameter mixing (McDonald et al., 2010). In each stage, every task runs
gradient descent on its own partition, and the weight deltas are averaged in a shuffle.
"""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.llm.batches import (
    Batches,
    to_list_array,
    split_large_batches,
    sanitize_text,
)
from inktrail.llm.maxent import BRANCHES, MaxEntModel, WordClasses
from inktrail.llm.words import tokenize_whitespace
from inktrail.sources.scratch import materialize

# End-of-text marker in the counts table. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

# Tasks emit weight deltas in blocks of this many rows, which are aggregated independently.
_BLOCK_ROWS = 256

_TALLIES_PER_SUM = 8


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with training counts for its vocabulary, the end token and OOV words."""

    maxent: MaxEntModel
    symbol_counts: np.ndarray
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return the `count` of each distinct `word`, including the end token."""

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words = tokenize_whitespace(batch["text"])
        counts = np.append(
            np.bincount(words.codes, minlength=len(words.vocabulary)), len(batch)
        )
        tokens = pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        )
        return pa.table({"word": tokens, "count": counts}).filter(counts > 0)

    def count_partition(batches: Batches) -> Batches:
        batch_counts = map(count_batch, split_large_batches(batches))
        while chunk := list(islice(batch_counts, _TALLIES_PER_SUM)):
            by_word = pa.concat_tables(chunk).group_by("word", use_threads=False)
            summed = by_word.aggregate([("count", "sum")])
            yield from summed.rename_columns({"count_sum": "count"}).to_batches()

    partial_counts = texts.mapInArrow(count_partition, "word string, count bigint")
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def _train_stage(
    texts: DataFrame, model: MaxEntModel, update_counts: np.ndarray
) -> None:
    """Add the tasks' mean delta, weighted by update count, to each weight row in place.

    `update_counts` grows by the same weighted mean of the tasks' update counts, which determines
    the next stage's step sizes.
    """

    def train(batches: Batches) -> Batches:
        # A plain copy would keep the unpickled dtype, for which `np.add.at` has no fast path.
        local_model = MaxEntModel(model.classes, model.weights.astype(np.float32))
        local_counts = update_counts.astype(np.float32)
        for batch in split_large_batches(batches):
            local_model.learn(
                model.classes.tokens(tokenize_whitespace(batch["text"])), local_counts
            )
        counts = (local_counts - update_counts).reshape(-1, _BLOCK_ROWS)
        deltas = (
            (local_model.weights - model.weights)
            .astype(np.float16)
            .reshape(len(counts), -1)
        )
        block_ids = np.flatnonzero(counts.any(axis=1))
        yield _serialize_blocks(block_ids, deltas[block_ids], counts[block_ids])

    def average(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for block_id, deltas, counts in _deserialize_blocks(batch):
                terms = np.column_stack([deltas, counts, np.ones(_BLOCK_ROWS)])
                sums[block_id] = sums.get(block_id, 0) + counts[:, None] * terms
        means = [
            total[:, :-1] / np.maximum(total[:, -1:], 1) for total in sums.values()
        ]
        deltas = [mean[:, :-1].astype(np.float16) for mean in means]
        yield _serialize_blocks(
            list(sums), deltas, [mean[:, -1].astype(np.float32) for mean in means]
        )

    schema = "block bigint, changes binary, counts binary"
    averaged = (
        texts.mapInArrow(train, schema).repartition("block").mapInArrow(average, schema)
    )
    for block_id, deltas, counts in _deserialize_blocks(averaged.toArrow()):
        rows = slice(block_id * _BLOCK_ROWS, (block_id + 1) * _BLOCK_ROWS)
        model.weights[rows] += deltas
        update_counts[rows] += counts


def _serialize_blocks(block_ids, deltas, counts) -> pa.RecordBatch:
    packed = [
        pa.array([row.tobytes() for row in rows], pa.binary())
        for rows in (deltas, counts)
    ]
    return pa.record_batch(
        [pa.array(block_ids, pa.int64()), *packed], ["block", "changes", "counts"]
    )


def _deserialize_blocks(
    batch: pa.RecordBatch | pa.Table,
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    return [
        (
            block_id.as_py(),
            np.frombuffer(deltas.as_buffer(), np.float16).reshape(
                _BLOCK_ROWS, BRANCHES
            ),
            np.frombuffer(counts.as_buffer(), np.float32),
        )
        for block_id, deltas, counts in zip(*batch.columns)
    ]


def train_language_model(
    docs: DataFrame,
    *,
    vocabulary_size: int = 2**17,
    hash_bits: int = 18,
    stages: int = 3,
    text: str = "text",
) -> LanguageModel:
    """Train `2**hash_bits` weight rows for one epoch over full texts, in `stages` disjoint shards.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or
    empty text has only the end token, and duplicate rows count each time. Counts do not depend on
    the partitioning. The weights do, slightly, as in any parallel gradient descent.
    """
    texts = docs.select(sanitize_text(text).alias("text"))
    counts = _count_tokens(texts)
    is_end = F.col("word") == END_TOKEN
    zero = F.lit(0)
    n_tokens, n_distinct, n_ends = counts.agg(
        F.coalesce(F.sum("count"), zero),
        F.count("*"),
        F.coalesce(F.sum(F.when(is_end, F.col("count"))), zero),
    ).first()
    by_count = counts.filter(~is_end).orderBy(F.desc("count"), "word")
    vocabulary = by_count.limit(vocabulary_size).toArrow()
    symbol_counts = np.append(vocabulary["count"].to_numpy(), [n_ends, 0])

    smoothed_counts = symbol_counts + 1
    smoothed_counts[-1] = _oov_mass(symbol_counts, n_tokens, n_distinct)
    classes = WordClasses.by_frequency(
        vocabulary["word"].combine_chunks(), smoothed_counts
    )
    n_rows = max(2**hash_bits, _BLOCK_ROWS)
    model = MaxEntModel(classes, np.zeros((n_rows, BRANCHES), np.float32))

    # A task's deltas are as large as the model, so give each task a full input split of text.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(texts.rdd.getNumPartitions() // stages // cores, 1) * cores
    update_counts = np.zeros(n_rows, np.float32)
    for stage in range(stages):
        shard = texts.filter(F.pmod(F.xxhash64("text"), F.lit(stages)) == stage)
        _train_stage(shard.coalesce(n_tasks), model, update_counts)
    return LanguageModel(model, symbol_counts, counts, n_tokens, n_distinct)


def _oov_mass(symbol_counts: np.ndarray, n_tokens: int, n_distinct: int) -> int:
    """Sum the add-one smoothed counts of all OOV words and one unseen word."""
    return int(
        n_tokens
        - symbol_counts.sum()
        + n_distinct
        - np.count_nonzero(symbol_counts)
        + 1
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score each row's full text with the model, returning its key as `doc_id`.

    `n_tokens` counts the words and the end token, and `n_known` those seen in training. `score` is
    the text's log10 probability under the model, and `base_score` under an add-one smoothed unigram
    baseline. Both treat all unseen words as a single word with a pseudocount of one. A null or
    empty text has only the end token. Duplicate rows get equal scores. Other columns are ignored.
    """
    maxent = model.maxent
    symbol_counts = model.symbol_counts

    def score(batches: Batches) -> Batches:
        log_counts = np.log10(symbol_counts + 1)
        for batch in split_large_batches(batches):
            words = tokenize_whitespace(batch["text"])
            tokens = maxent.classes.tokens(words)
            is_oov = (
                tokens.symbols[tokens.symbols != maxent.classes.end]
                == maxent.classes.rare
            )
            n_oov = np.bincount(words.owners[is_oov], minlength=len(batch))
            is_known = symbol_counts[tokens.symbols] > 0
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": words.lengths + 1,
                    "n_known": np.bincount(
                        tokens.owners[is_known], minlength=len(batch)
                    ),
                    "log_counts": np.bincount(
                        tokens.owners, log_counts[tokens.symbols]
                    ),
                    "score": np.bincount(
                        tokens.owners, maxent.log10_probabilities(tokens)
                    ),
                    "n_rare": n_oov,
                    "rare_words": to_list_array(
                        words.vocabulary.take(words.codes[is_oov]), n_oov
                    ),
                }
            )

    texts = docs.select(F.col(key).alias("doc_id"), sanitize_text(text).alias("text"))
    schema = (
        f"doc_id {texts.dtypes[0][1]}, n_tokens bigint, n_known bigint, log_counts double,"
        " score double, n_rare bigint, rare_words array<string>"
    )
    scored = texts.mapInArrow(score, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    scored = materialize(scored)
    oov_stats = (
        scored.select("row", F.explode("rare_words").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(F.count("*"), F.sum(F.log10(F.col("count") + 1)))
        .toDF("row", "rare_known", "rare_logs")
    )
    log_total_mass = F.log10(F.lit(model.n_tokens + model.n_distinct + 1))
    log_oov_mass = F.log10(
        F.lit(_oov_mass(symbol_counts, model.n_tokens, model.n_distinct))
    )
    oov_log_counts = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(oov_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (
            F.col("log_counts") + oov_log_counts - F.col("n_tokens") * log_total_mass
        ).alias("base_score"),
        (F.col("score") + oov_log_counts - F.col("n_rare") * log_oov_mass).alias(
            "score"
        ),
    )
