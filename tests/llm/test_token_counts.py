import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from inktrail.llm import queries
from inktrail.llm.token_counts import (
    MAX_VECTORIZED_LENGTH,
    BpeMerger,
    with_token_counts,
)
from tests.helpers import collect_tuples
from tests.llm.corpus import read_sample_rows, make_texts_df

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def merger():
    return BpeMerger(MODEL)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = SentencePieceProcessor(model_file=MODEL)
    return lambda text: len(tokenizer.encode(text or ""))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text(max_size=40) | st.text("abet  ▁=-.\r\n", max_size=80), max_size=8)
)
def test_token_counts_match_sentencepiece(merger, library_count, texts):
    assert merger.count(pa.array(texts, pa.string())).tolist() == list(
        map(library_count, texts)
    )


def test_equal_rank_pairs_merge_left_to_right(merger, library_count):
    lengths = [*range(70), *range(MAX_VECTORIZED_LENGTH - 3, MAX_VECTORIZED_LENGTH + 3)]
    texts = [
        pattern * length + "end"
        for pattern in (" ", "=", "a", "ab")
        for length in lengths
    ]
    assert merger.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_handles_long_text_without_word_boundaries(merger, library_count):
    chars = random.Random(0).choices("etaoinshr梦\U0001f9ff\n", k=30_000)
    texts = [" " * 20_000, "a" * 20_001, "".join(chars)]
    assert merger.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_handles_edge_cases_and_column_collisions(spark, library_count):
    texts = [None, "", " ", "<s>hello</s>", "same", "same", "word " * 800_000]
    rows = [(text, -1, "kept") for text in texts]
    docs_df = spark.createDataFrame(rows, ["text", "n_tokens", "a.b"])
    expected = [(library_count(text), "kept") for text in texts]
    assert collect_tuples(with_token_counts(docs_df, MODEL).drop("text")) == expected
    assert with_token_counts(make_texts_df(spark, []), MODEL).collect() == []


def test_sample_token_counts_match_sentencepiece(spark, exports, library_count):
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 4096)
        for doc in read_sample_rows(exports["sf0.01"], "documents")
        for count in [library_count(doc["text"])]
    ]
    counts_df = queries.document_token_counts(spark, exports["sf0.01"])
    assert sorted(collect_tuples(counts_df)) == sorted(expected)
