import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from inktrail.llm import batches
from inktrail.llm.words import (
    TokenizedTexts,
    tokenize_alphanumeric,
    tokenize_whitespace,
    window_hashes,
)
from tests.llm.corpus import words_of

TEXTS = st.lists(st.text("aAbÉé1 \t\n\x0b\x0c\r\x1c\xa0,-“”", max_size=30), max_size=6)


def to_word_lists(tokenized: TokenizedTexts) -> list[list[str]]:
    tokens = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [
        tokens[start:stop]
        for start, stop in zip(tokenized.offsets, tokenized.offsets[1:])
    ]


@given(TEXTS)
def test_tokenize_whitespace_splits_on_ascii_whitespace(texts):
    padded = pa.array(["left out", *texts], pa.string())
    assert to_word_lists(tokenize_whitespace(padded[1:])) == [
        words_of(text) for text in texts
    ]


@given(TEXTS)
def test_tokenize_alphanumeric_ignores_case_and_punctuation(texts):
    expected = [regex.findall(r"[\pL\pN]+", text.lower()) for text in texts]
    assert (
        to_word_lists(tokenize_alphanumeric(pa.array(texts, pa.string()))) == expected
    )


def test_window_hashes_are_order_sensitive_and_ignore_skipped_positions():
    hashes = tokenize_whitespace(pa.array(["a x b a y b b x a"])).hashes()
    windows = window_hashes(hashes, [0, 2])
    assert len(windows) == 7
    assert windows[0] == windows[3] != windows[6]
    assert len(window_hashes(np.array([1], np.uint64), [0, 2])) == 0


def test_splits_batches_by_byte_size_at_row_boundaries(monkeypatch):
    monkeypatch.setattr(batches, "BYTES_PER_PIECE", 10)
    texts = ["abcd", "", "efgh", "x" * 35, "ij", "klmnop"]
    chunks = batches.split_large_batches([pa.record_batch({"text": texts})])
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        texts[:3],
        texts[3:5],
        texts[5:],
    ]
