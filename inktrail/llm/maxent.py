"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001).

A word's probability is the product of the branch probabilities on its path through the class tree.
Each decision is a softmax over `BRANCHES` children. Its logits are the sum of one weight row per
context feature, indexed by hashing the feature together with the class.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inktrail.llm.batches import lengths_to_offsets
from inktrail.llm.words import TokenizedTexts, hash_strings, window_hashes

BRANCHES = 8

# Backward offsets of the context words in each feature: bigram, trigram and skip-gram.
FEATURE_OFFSETS = ((1,), (2, 1), (2,))
_CONTEXT_LENGTH = max(map(max, FEATURE_OFFSETS))

# The step size for a weight row with n updates is LEARNING_RATE / (LR_DECAY_SCALE + n).
LEARNING_RATE = 4.0
LR_DECAY_SCALE = 25.0

_TOKENS_PER_STEP = 4096
_ONES = np.ones(BRANCHES, np.float32)

# Clipping bound that keeps the exponentiated weights within float32 range.
_MAX_WEIGHT = 12


class TokenBatch(NamedTuple):
    """The `symbols`, feature hashes and text indices (`owners`) of all words and end tokens."""

    symbols: np.ndarray
    features: np.ndarray
    owners: np.ndarray


class BranchChoices(NamedTuple):
    """The branch decisions on a mini-batch's token paths, as a decisions-by-branches matrix.

    Each decision has a class and one weight row index per feature in `rows`. `taken` holds the flat
    indices of the target branches, and `firsts` the index of each token's first decision.
    """

    classes: np.ndarray
    rows: np.ndarray
    taken: np.ndarray
    firsts: np.ndarray


@dataclass(frozen=True)
class WordClasses:
    """A class tree over the symbols: `words`, then end-of-text, then out-of-vocabulary (OOV).

    `shares` holds each class's prior branch probabilities, most frequent class first. The path of
    symbol `i` is `paths[path_offsets[i] : path_offsets[i + 1]]`, as flat indices into `shares`.
    """

    words: pa.Array
    shares: np.ndarray
    paths: np.ndarray
    path_offsets: np.ndarray

    @classmethod
    def by_frequency(cls, words: pa.Array, counts: np.ndarray) -> "WordClasses":
        """Build a Huffman tree, merging rare symbols first so frequent ones get short paths."""
        heap = sorted((count, [symbol]) for symbol, count in enumerate(counts.tolist()))
        priors = np.zeros(
            (-(-(len(counts) - 1) // (BRANCHES - 1)), BRANCHES), np.float32
        )
        paths = [[] for _ in counts]
        for class_id in reversed(range(len(priors))):
            n_children = (len(heap) - 2) % (BRANCHES - 1) + 2
            child_counts, children = zip(
                *[heapq.heappop(heap) for _ in range(n_children)]
            )
            priors[class_id, :n_children] = np.divide(child_counts, sum(child_counts))
            for edge, symbols in enumerate(children, start=class_id * BRANCHES):
                for symbol in symbols:
                    paths[symbol].append(edge)
            heapq.heappush(heap, (sum(child_counts), list(chain(*children))))
        edges = np.fromiter(chain(*paths), np.int32)
        return cls(
            words,
            priors,
            edges,
            lengths_to_offsets(np.array([len(path) for path in paths])),
        )

    @property
    def end(self) -> int:
        return len(self.words)

    @property
    def rare(self) -> int:
        return len(self.words) + 1

    def tokens(self, words: TokenizedTexts) -> TokenBatch:
        """Encode a batch of texts. OOV context words are represented by a two-character suffix."""
        word_ids = (
            pc.index_in(words.vocabulary, self.words).fill_null(self.rare).to_numpy()
        )
        suffixes = pc.utf8_slice_codeunits(words.vocabulary, -2).dictionary_encode()
        suffix_hashes = hash_strings(suffixes.dictionary)[suffixes.indices.to_numpy()]
        context_ids = np.where(
            word_ids == self.rare, suffix_hashes, (word_ids + 1).astype(np.uint64)
        )
        context, _ = words.spread_out(context_ids.take(words.codes), _CONTEXT_LENGTH, 0)

        symbols = np.insert(word_ids.take(words.codes), words.offsets[1:], self.end)
        text_indices = np.repeat(np.arange(len(words.lengths)), words.lengths + 1)
        positions = (
            np.arange(len(symbols))
            + (_CONTEXT_LENGTH - 1) * text_indices
            + _CONTEXT_LENGTH
        )
        features = np.empty((len(FEATURE_OFFSETS), len(symbols)), np.uint64)
        for idx, distances in enumerate(FEATURE_OFFSETS):
            hashes = window_hashes(
                context + idx * 2**32, [distances[0] - d for d in distances]
            )
            np.right_shift(hashes.take(positions - distances[0]), 32, out=features[idx])
        return TokenBatch(symbols, features.view(np.int64), text_indices)

    def choices(self, tokens: TokenBatch, n_rows: int) -> Iterator[BranchChoices]:
        """Yield the branch decisions for each mini-batch of `_TOKENS_PER_STEP` tokens.

        A feature's hash gives its weight row for the first class, and the other classes follow in
        order. This keeps a token's most frequently accessed rows contiguous in memory.
        """
        for start in range(0, len(tokens.symbols), _TOKENS_PER_STEP):
            batch_slice = slice(start, start + _TOKENS_PER_STEP)
            starts = self.path_offsets.take(tokens.symbols[batch_slice])
            depths = self.path_offsets.take(tokens.symbols[batch_slice] + 1) - starts
            offsets = depths.cumsum() - depths
            token_idx = np.arange(len(depths)).repeat(depths)
            decision_idx = np.arange(len(token_idx))
            edges = self.paths.take(
                (starts - offsets).take(token_idx) + decision_idx
            ).astype(np.int64)
            classes = edges // BRANCHES
            rows = tokens.features[:, batch_slice].take(token_idx, axis=1)
            rows += classes
            rows &= n_rows - 1
            yield BranchChoices(
                classes, rows, (decision_idx - classes) * BRANCHES + edges, offsets
            )


@dataclass(frozen=True)
class MaxEntModel:
    """A model with `weights` of shape (2**k, `BRANCHES`). All-zero weights give a unigram model."""

    classes: WordClasses
    weights: np.ndarray

    def log10_probabilities(self, tokens: TokenBatch) -> np.ndarray:
        """Return the log10 probability of each token's symbol given its context."""
        exp_weights = np.exp(self.weights.clip(-_MAX_WEIGHT, _MAX_WEIGHT))
        log_probs = []
        for classes, rows, targets, offsets in self.classes.choices(
            tokens, len(exp_weights)
        ):
            odds = self.classes.shares.take(classes, axis=0)
            for feature_rows in rows:
                odds *= exp_weights.take(feature_rows, axis=0)
            log_probs.append(
                np.add.reduceat(np.log(odds.take(targets) / (odds @ _ONES)), offsets)
            )
        return np.concatenate(log_probs) / np.log(10)

    def learn(self, tokens: TokenBatch, update_counts: np.ndarray) -> None:
        """Run mini-batch SGD on the log loss, incrementing per-row `update_counts` in place."""
        # Scatter-adds dominate the runtime, so view weights as complex to update two at a time.
        columns = self.weights.view(np.complex64).T
        for classes, rows, targets, _ in self.classes.choices(
            tokens, len(self.weights)
        ):
            logits = self.weights.take(rows[0], axis=0)
            for feature_rows in rows[1:]:
                logits += self.weights.take(feature_rows, axis=0)
            odds = np.exp(
                logits.clip(-_MAX_WEIGHT, _MAX_WEIGHT, out=logits), out=logits
            )
            odds *= self.classes.shares.take(classes, axis=0)

            # Leave the gradient scaled by `totals`, since it is cheaper to normalize the steps.
            totals = odds @ _ONES
            odds.ravel()[targets] -= totals
            gradients = np.ascontiguousarray(odds.view(np.complex64).T)

            np.add.at(update_counts, rows.ravel(), update_counts.dtype.type(1))
            steps = (
                -LEARNING_RATE / ((LR_DECAY_SCALE + update_counts.take(rows)) * totals)
            ).astype(np.complex64)
            for feature_rows, step in zip(rows, steps):
                for column, gradient in zip(columns, gradients):
                    np.add.at(column, feature_rows, gradient * step)
