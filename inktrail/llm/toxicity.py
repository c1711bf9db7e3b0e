"""Toxicity scoring with a classifier chain (Read et al., 2011).

Each category has a logistic regression model whose features are the words in a text and the
probabilities of the preceding categories. Training uses out-of-fold probabilities, so later models
weight earlier ones according to their performance on unseen text.

Word features are binary, so a single insult has the same weight regardless of document length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.llm.batches import (
    Batches,
    to_list_array,
    split_large_batches,
    apply_text_udf,
    sanitize_text,
)
from inktrail.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from inktrail.llm.words import tokenize_alphanumeric
from inktrail.sources.scratch import materialize

# Minimum G statistic for a word to be selected as a feature (p = 0.0001).
G_STATISTIC_THRESHOLD = 15.1

# Prior standard deviation for the intercept and the weights of preceding categories.
_WEAK_PRIOR_STDDEV = 5.0

_HIGH_RATE_THRESHOLD = 0.85


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. `weights[i]` covers each word, the intercept and each category before `i`."""

    categories: tuple[str, ...]
    words: pa.Array
    weights: tuple[np.ndarray, ...]

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return an array of per-text probabilities for each category, in chain order."""
        tokens = tokenize_alphanumeric(texts)
        shape = len(texts), len(self.words)
        features = _build_presence_matrix(
            tokens.owners, tokens.places_in(self.words), shape
        )
        inputs = [np.ones(len(texts))]
        for weights in self.weights:
            features = features.with_column(inputs[-1])
            inputs.append(sigmoid(features.times(weights)))
        return inputs[1:]

    def probabilities(self, text: str) -> Column:
        """Return a struct of per-category probabilities for the `text` column."""
        schema = ", ".join(f"`{category}` double" for category in self.categories)
        return apply_text_udf(text, self.predict, schema)


def _build_presence_matrix(
    text_indices: np.ndarray, word_indices: np.ndarray, shape: tuple[int, int]
) -> SparseMatrix:
    """Build a binary document-term matrix, ignoring negative (out-of-vocabulary) word indices."""
    in_vocab = word_indices >= 0
    flat_indices = np.sort(
        text_indices[in_vocab].astype(np.int64) * shape[1] + word_indices[in_vocab]
    )
    flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
    return SparseMatrix(
        *np.divmod(flat_indices, max(shape[1], 1)), np.ones(len(flat_indices)), shape
    )


def _extract_distinct_words(batches: Batches) -> Batches:
    for batch in split_large_batches(batches):
        tokens = tokenize_alphanumeric(batch["text"])
        presence = _build_presence_matrix(
            tokens.owners, tokens.codes, (len(batch), len(tokens.vocabulary))
        )
        lengths = np.bincount(presence.rows, minlength=len(batch))
        word_lists = to_list_array(tokens.vocabulary.take(presence.columns), lengths)
        yield batch.drop_columns("text").append_column("words", word_lists)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    folds: int,
    key: str,
    text: str,
) -> DataFrame:
    """Return `labels`, `fold` and distinct `words` for a deterministic, deduplicated sample."""
    labelled = labels.join(docs.select(key), key, "left_semi")
    sample = labelled.orderBy(F.xxhash64(key), key, "labels").limit(max_examples)
    texts = docs.select(key, sanitize_text(text).alias("text")).join(
        F.broadcast(sample), key
    )
    deduplicated = texts.groupBy(key, "labels").agg(F.max("text").alias("text"))
    fold = F.pmod(F.xxhash64("text"), F.lit(folds)).alias("fold")
    examples = deduplicated.select("labels", fold, "text").distinct()
    schema = "labels array<int>, fold bigint, words array<string>"
    return materialize(examples.mapInArrow(_extract_distinct_words, schema))


def _g_statistic(positive_freq, doc_freq, positives, total, log):
    """Compute the G statistic for a word found in `doc_freq` texts, `positive_freq` positive.

    Accepts NumPy arrays or Spark columns, given the matching `log` function.
    """

    def sum_xlogx(*counts):
        return sum(count * log(count + 1e-9) for count in counts)

    cell_terms = sum_xlogx(
        positive_freq,
        doc_freq - positive_freq,
        positives - positive_freq,
        total - positives - doc_freq + positive_freq,
    )
    return 2 * (
        cell_terms
        + sum_xlogx(total)
        - sum_xlogx(doc_freq, total - doc_freq, positives, total - positives)
    )


def _select_feature_words(
    examples: DataFrame, n_categories: int, folds: int, limit: int
) -> pa.Array:
    """Select words positively associated with any category, in descending G statistic order.

    A word qualifies if it is significant on the full training set or with any one fold held out.
    """
    counts = []
    for category, fold in product(range(n_categories), range(folds)):
        label = F.when(F.col("fold") == fold, F.col("labels")[category])
        counts.append(F.count_if(label == 1).alias(f"hits_{category}_{fold}"))
        counts.append(F.count(label).alias(f"seen_{category}_{fold}"))
    totals = examples.agg(*counts).first()
    word_counts = (
        examples.select("*", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*counts)
    )

    def build_contingency_table(category: int, held_out_fold: int) -> Column:
        training_folds = [fold for fold in range(folds) if fold != held_out_fold]
        return F.array(
            *[
                F.lit(
                    sum(
                        source[f"{metric}_{category}_{fold}"] for fold in training_folds
                    )
                ).cast("double")
                for source in (word_counts, totals)
                for metric in ("hits", "seen")
            ]
        )

    tables = [
        build_contingency_table(*args)
        for args in product(range(n_categories), range(folds + 1))
    ]
    positive_freq, doc_freq, positives, total = (F.col("table")[i] for i in range(4))
    top_words = (
        word_counts.select("word", F.explode(F.array(*tables)).alias("table"))
        .filter(positive_freq * total > doc_freq * positives)
        .select(
            "word",
            _g_statistic(positive_freq, doc_freq, positives, total, F.log).alias(
                "strength"
            ),
        )
        .filter(F.col("strength") >= G_STATISTIC_THRESHOLD)
        .groupBy("word")
        .agg(F.max("strength").alias("strength"))
        .orderBy(F.desc("strength"), "word")
        .limit(limit)
    )
    return top_words.toArrow()["word"].combine_chunks()


def _encode_examples(examples: DataFrame, vocabulary: pa.Array) -> pa.Table:
    """Encode words as `vocabulary` indices and collect the examples in a deterministic order."""

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            word_indices = pc.index_in(batch["words"].flatten(), vocabulary)
            text_indices = pc.list_parent_indices(batch["words"]).filter(
                word_indices.is_valid()
            )
            word_lists = to_list_array(
                word_indices.drop_null(),
                np.bincount(text_indices, minlength=len(batch)),
            )
            yield batch.drop_columns("words").append_column("words", word_lists)

    encoded = examples.mapInArrow(
        encode_batches, "labels array<int>, fold bigint, words array<int>"
    )
    return encoded.coalesce(1).sortWithinPartitions(*encoded.columns).toArrow()


def _fit_category_model(
    features: SparseMatrix, n_words: int, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Fit one category's model, using only `train_mask` rows for feature selection and fitting.

    Each word's prior scale grows with its log-count ratio (Wang and Manning, 2012). Words found
    almost exclusively in positive examples get a positive prior mean, so they carry weight even if
    they always co-occur with other predictive words.
    """
    positives = labels[train_mask].sum()
    total = train_mask.sum()
    positive_freq = features.transposed_times(labels * train_mask)[:n_words]
    doc_freq = features.transposed_times(train_mask)[:n_words]
    log_ratio = np.log(
        (positive_freq + 0.5)
        / (positives + 1)
        * (total - positives + 1)
        / (doc_freq - positive_freq + 0.5)
    )
    is_significant = (
        _g_statistic(positive_freq, doc_freq, positives, total, np.log)
        >= G_STATISTIC_THRESHOLD
    )
    prior_scales = np.full(features.shape[1], _WEAK_PRIOR_STDDEV)
    prior_scales[:n_words] = np.where(is_significant, np.maximum(log_ratio, 0), 0)
    prior_means = np.zeros_like(prior_scales)
    prior_means[:n_words] = np.where(
        positive_freq >= _HIGH_RATE_THRESHOLD * (doc_freq + 1),
        prior_scales[:n_words],
        0,
    )
    return fit_logistic(features, labels, train_mask, prior_scales, prior_means)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_examples: int = 30_000,
    max_words: int = 4096,
    folds: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> ClassifierChain:
    """Train a chain on the 0/1 or boolean columns `categories` of `labels`, in that order.

    At most `max_examples` labelled documents are sampled by a hash of their `key`. Spark selects
    the `max_words` most predictive words from the full texts, and only the binary document-term
    matrix is collected for fitting. A null label excludes the row from that category, and labels
    without a matching document are ignored. A category with no labels predicts 0.5 for every text.
    """
    label_array = F.array(
        *[F.col(name).cast("boolean").cast("int") for name in categories]
    )
    labelled = labels.select(key, label_array.alias("labels")).filter(
        F.exists("labels", F.isnotnull)
    )
    examples = _sample_training_examples(docs, labelled, max_examples, folds, key, text)
    vocabulary = _select_feature_words(examples, len(categories), folds, max_words)
    sample = _encode_examples(examples, vocabulary)

    word_lists = sample["words"].combine_chunks()
    fold_ids = sample["fold"].to_numpy()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    features = _build_presence_matrix(
        text_indices, word_lists.flatten().to_numpy(), (len(sample), len(vocabulary))
    )
    flat_labels = sample["labels"].combine_chunks().flatten().fill_null(-1).to_numpy()

    weights, chain_input = [], np.ones(len(sample))
    for category_labels in flat_labels.reshape(len(sample), len(categories)).T:
        features = features.with_column(chain_input)
        targets = (category_labels == 1).astype(float)
        is_labelled = category_labels >= 0
        weights.append(
            _fit_category_model(features, len(vocabulary), targets, is_labelled)
        )
        if len(weights) < len(categories):
            chain_input = np.empty(len(sample))
            for held_out in (fold_ids == fold for fold in range(folds)):
                fold_weights = _fit_category_model(
                    features, len(vocabulary), targets, is_labelled & ~held_out
                )
                chain_input[held_out] = sigmoid(features.times(fold_weights))[held_out]
    return ClassifierChain(tuple(categories), vocabulary, tuple(weights))


def with_probabilities(
    docs: DataFrame, chain: ClassifierChain, text: str = "text"
) -> DataFrame:
    """Add `p_<category>` for each category of the chain, scoring full texts without a shuffle.

    Null and empty texts are scored as texts with no feature words. Duplicate rows are preserved,
    as are existing columns unless an output column has the same name.
    """
    scores = chain.probabilities(text)
    return docs.withColumns(
        {f"p_{category}": scores[category] for category in chain.categories}
    )


def drop_rejected(
    docs: DataFrame,
    chain: ClassifierChain,
    category: str,
    cutoff: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose probability of `category` is at most `cutoff`, preserving all columns."""
    return docs.filter(chain.probabilities(text)[category] <= cutoff)
