"""Tokenization of text batches into flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from inktrail.llm.batches import lengths_to_offsets

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. Text `i` is `vocabulary[codes[offsets[i] : offsets[i + 1]]]`.

    String operations run once per vocabulary entry rather than once per token.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]

    def places_in(self, target_vocab: pa.Array) -> np.ndarray:
        """Return each token's index in `target_vocab`, or -1 if it is missing."""
        return (
            pc.index_in(self.vocabulary, target_vocab)
            .fill_null(-1)
            .to_numpy()[self.codes]
        )

    def spread_out(
        self, values: np.ndarray, pad_width: int, pad_value: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-token `values` with padding around each text, and the text start offsets.

        A sliding window over the result never spans two texts unless it is longer than `pad_width`.
        """
        starts = self.offsets[:-1] + pad_width * np.arange(1, len(self.offsets))
        padded = np.full(
            len(values) + pad_width * len(self.offsets), pad_value, values.dtype
        )
        padded[np.arange(len(values)) + pad_width * (self.owners + 1)] = values
        return padded, starts


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and lowercase A-Z, leaving other characters unchanged."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return TokenizedTexts(
        encoded.dictionary,
        codes[non_empty],
        lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase Unicode alphanumeric tokens, treating punctuation as a delimiter."""
    tokens = tokenize_whitespace(texts)
    lowercased = pc.utf8_lower(tokens.vocabulary)
    subtokens = tokenize_whitespace(
        pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", " ")
    )
    counts = subtokens.lengths[tokens.codes]
    offsets = lengths_to_offsets(counts)
    indices = np.repeat(
        subtokens.offsets[tokens.codes] - offsets[:-1], counts
    ) + np.arange(offsets[-1])
    return TokenizedTexts(
        subtokens.vocabulary, subtokens.codes[indices], offsets[tokens.offsets]
    )


def window_hashes(hashes: np.ndarray, positions: list[int]) -> np.ndarray:
    """For each full sliding window, combine the token hashes at the ascending `positions`."""
    n_windows = max(len(hashes) - positions[-1], 0)
    combined = np.zeros(n_windows, np.uint64)
    for position in positions:
        combined ^= combined >> np.uint64(29)
        combined += hashes[position : position + n_windows]
        combined *= _GOLDEN_RATIO_64
    return combined
