"""Count SentencePiece BPE tokens using vectorized, rank-ordered merges.

A batch of texts is split into pre-tokens, whose boundaries no merge can cross. Pre-tokens are
deduplicated and stored as one ragged array of symbols. Each step merges the lowest-ranked pair of
every sequence at once and drops finished sequences. The symbols left after merging are counted.
"""

import heapq
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from inktrail.llm.batches import apply_text_udf, lengths_to_offsets

# SentencePiece's whitespace marker.
SPACE = "▁"

# Vectorized merging takes one step per merge, so longer sequences use a heap, with the same result.
MAX_VECTORIZED_LENGTH = 512

_NO_MERGE = np.iinfo(np.int32).max


class BpeMerger:
    """Token counter that stores a BPE model's merge ranks as arrays.

    A symbol is a piece id. An out-of-vocabulary character uses byte fallback, never merges, and is
    encoded as its negated UTF-8 byte length.
    """

    def __init__(self, model_path: str):
        """Load the model on the driver. Tasks receive a copy, so they do not need the file."""
        self._model = model = SentencePieceProcessor(model_file=model_path)
        self._size = model.get_piece_size()
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece_id): piece_id
            for piece_id in range(self._size)
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        scores = np.array([model.get_score(piece_id) for piece_id in range(self._size)])
        piece_ranks = np.unique(-scores, return_inverse=True)[1]
        merges = sorted(
            (
                vocab[piece[:i]] * self._size + vocab[piece[i:]],
                piece_id,
                piece_ranks[piece_id],
            )
            for piece, piece_id in vocab.items()
            for i in range(1, len(piece))
            if piece[:i] in vocab and piece[i:] in vocab
        )
        pairs, merged, ranks = np.array([*merges, (self._size**2, 0, _NO_MERGE)]).T
        self._pairs = np.ascontiguousarray(pairs)
        self._merged = merged.astype(np.int32)
        self._ranks = ranks.astype(np.int32)
        self._letters = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._refuse_other_models(model_path, list(vocab))

    def _refuse_other_models(self, model_path: str, pieces: list[str]) -> None:
        samples = [
            "".join(pieces[start : start + 3]) for start in range(0, len(pieces), 50)
        ]
        samples.append("\U0010fffd\U0010fffd")
        expected = [len(self._model.encode(sample)) for sample in samples]
        spans_words = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)
        if spans_words or self.count(pa.array(samples)).tolist() != expected:
            raise ValueError(
                f"{model_path} is not a word-bounded BPE model with byte fallback"
            )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, offsets = self._pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        counts = self._count_pre_tokens(encoded.dictionary)[encoded.indices.to_numpy()]
        return np.diff(lengths_to_offsets(counts)[offsets])

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split before each run of spaces. Return pre-tokens and per-text offsets."""
        normalized = [
            self._model.normalize(text).encode() for text in texts.to_pylist()
        ]
        bounds = lengths_to_offsets(
            np.array([len(text) for text in normalized], np.int64)
        )
        content = b"".join(normalized)
        data = np.frombuffer(content, np.uint8)
        first, second, third = SPACE.encode()
        spaces = np.flatnonzero(data == first)
        spaces = spaces[(data[spaces + 1] == second) & (data[spaces + 2] == third)]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[spaces] = True
        is_split[spaces + 3] = False
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        bufs = pa.py_buffer(splits), pa.py_buffer(content)
        return pa.LargeStringArray.from_buffers(
            len(splits) - 1, *bufs
        ), splits.searchsorted(bounds)

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        lengths = pc.utf8_length(pre_tokens).to_numpy()
        symbols = self._symbols("".join(pre_tokens.to_numpy(zero_copy_only=False)))
        offsets = lengths_to_offsets(lengths)
        counts = np.diff(lengths_to_offsets(np.maximum(-symbols, 1))[offsets])
        is_short = lengths <= MAX_VECTORIZED_LENGTH
        counts[is_short] -= self._merge_in_step(
            symbols[is_short.repeat(lengths)], lengths[is_short]
        )
        for index in np.flatnonzero(~is_short):
            counts[index] -= self._merge_by_heap(
                symbols[offsets[index] : offsets[index + 1]]
            )
        return counts

    def _symbols(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        utf8_ranges = np.diff([0, 0x80, 0x800, 0x10000, 0x110000])
        symbol_lookup = np.repeat(np.array([-1, -2, -3, -4], np.int32), utf8_ranges)
        symbol_lookup[list(self._letters)] = list(self._letters.values())
        return symbol_lookup[code_points]

    def _entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each symbol pair's merge table index, or -1 for the trailing no-merge sentinel."""
        pairs = left.astype(np.int64) * self._size + right
        entries = self._pairs.searchsorted(pairs).astype(np.int32)
        entries[(self._pairs[entries] != pairs) | (right < 0)] = -1
        return entries

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge all sequences of a ragged array in lockstep and return the merge count of each."""
        n_merges = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        entries = self._entries(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            entries[offsets[1:] - 1] = -1
            # Pack the position into the low bits so that rank ties resolve to the leftmost pair.
            priorities = self._ranks[entries].astype(np.int64) << 32 | np.arange(
                len(symbols)
            )
            min_priorities = np.minimum.reduceat(priorities, offsets[:-1])
            can_merge = min_priorities >> 32 != _NO_MERGE
            positions = min_priorities[can_merge] & 0xFFFFFFFF
            symbols[positions] = self._merged[entries[positions]]

            keep_mask = can_merge.repeat(lengths)
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            entries = entries[keep_mask]
            active = active[can_merge]
            lengths = lengths[can_merge] - 1
            n_merges[active] += 1

            positions += lengths_to_offsets(lengths)[:-1] - offsets[:-1][can_merge]
            changed = np.concatenate([positions - 1, positions])
            next_symbols = symbols.take(changed + 1, mode="wrap")
            entries[changed] = self._entries(symbols[changed], next_symbols)
        return n_merges

    def _merge_by_heap(self, sequence: np.ndarray) -> int:
        """Count the merges for one long sequence in O(n log n) time using a heap."""
        end = len(sequence)
        symbols = np.append(sequence, -1)
        prev_pos = np.arange(-1, end)
        next_pos = np.arange(1, end + 2)
        entries = self._entries(symbols, np.roll(symbols, -1))
        positions = np.flatnonzero(entries >= 0)
        heap = np.sort(
            self._ranks[entries[positions]].astype(np.int64) << 32 | positions
        ).tolist()
        n_merges = 0
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            if self._ranks[entries[pos]] != rank:
                continue
            symbols[pos] = self._merged[entries[pos]]
            entries[next_pos[pos]] = -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            n_merges += 1
            changed = np.array([prev_pos[pos], pos] if pos else [pos])
            entries[changed] = self._entries(
                symbols[changed], symbols[next_pos[changed]]
            )
            for left in changed[entries[changed] >= 0].tolist():
                heapq.heappush(heap, int(self._ranks[entries[left]]) << 32 | left)
        return n_merges


def with_token_counts(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of the full text, excluding BOS and EOS tokens.

    Null or empty text has 0 tokens, and strings such as `<s>` are treated as plain text. Each row,
    including duplicates, is counted independently. Other columns are preserved, but an existing
    `n_tokens` is overwritten.
    """
    merger = BpeMerger(model_path)
    result = apply_text_udf(
        text_col, lambda texts: [merger.count(texts)], "n_tokens bigint"
    )
    return docs.withColumn("n_tokens", result["n_tokens"])
