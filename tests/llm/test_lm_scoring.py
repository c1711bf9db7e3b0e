import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from inktrail.llm import queries
from inktrail.llm.lm_scoring import score_texts, train_language_model
from inktrail.llm.maxent import TokenBatch
from inktrail.llm.words import tokenize_whitespace
from tests.helpers import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpus import random_words, read_sample_rows, make_texts_df, words_of


def generate_patterned_text(rng: random.Random) -> str:
    """Generate text where every other token is determined by the token two positions earlier."""
    start = rng.randrange(20)
    return " ".join(
        f"n{(start + step) % 20} {random_words(rng, 1, 300)[0]}" for step in range(30)
    )


def reference_base_scores(
    training_texts: list[str | None], texts: dict[int, str | None]
) -> list[dict]:
    counts = Counter(
        token for text in training_texts for token in [*words_of(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": math.fsum(
                math.log10((counts[token] + 1) / smoothed_total) for token in tokens
            ),
        }
        for doc_id, text in texts.items()
        for tokens in [[*words_of(text), None]]
    ]


TRAINING_TEXTS = [
    None,
    "",
    "É é A a",
    *(generate_patterned_text(random.Random(seed)) for seed in range(3000)),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_texts_df(spark, TRAINING_TEXTS), vocabulary_size=100, hash_bits=14
    )


def test_next_symbol_probabilities_sum_to_one(model):
    word_classes = model.maxent.classes
    context_features = word_classes.tokens(
        tokenize_whitespace(pa.array(["n3 w1 n4 w299"]))
    ).features[:, -1:]
    symbols = np.arange(word_classes.rare + 1)
    all_symbols_batch = TokenBatch(
        symbols, context_features.repeat(len(symbols), axis=1), symbols * 0
    )
    probabilities = 10 ** model.maxent.log10_probabilities(all_symbols_batch)
    assert probabilities.sum() == pytest.approx(1, abs=1e-4)


def test_skip_gram_features_capture_patterns_unigrams_miss(spark, model):
    text = generate_patterned_text(random.Random("unseen"))
    shuffled_text = " ".join(random.Random(0).sample(text.split(), 60))
    scores_df = score_texts(make_texts_df(spark, [text, shuffled_text]), model).orderBy(
        "doc_id"
    )
    (base_score, score), (shuffled_base_score, shuffled_score) = collect_tuples(
        scores_df, "base_score", "score"
    )
    assert base_score == pytest.approx(shuffled_base_score)
    assert score > base_score + 35
    assert shuffled_score < base_score


def test_counts_are_exact_for_rare_words_and_edge_case_rows(spark, model):
    long_text = " ".join(random_words(random.Random(1), 300_000, 400))
    texts = {0: None, 1: "", 2: "A É never-seen </s>", 3: long_text}
    rows = [
        (doc_id, text, "x", "x") for doc_id, text in [*texts.items(), (2, texts[2])]
    ]
    scores_df = score_texts(
        spark.createDataFrame(rows, ["doc_id", "text", "row", "score"]), model
    )
    expected = reference_base_scores(TRAINING_TEXTS, texts)
    assert_same_rows(scores_df.drop("score"), [*expected, expected[2]])
    assert all(-math.inf < score < 0 for (score,) in collect_tuples(scores_df, "score"))


def test_handles_empty_scoring_and_training_inputs(spark, model):
    assert score_texts(make_texts_df(spark, []), model).collect() == []
    untrained_model = train_language_model(
        make_texts_df(spark, []), hash_bits=8, stages=1
    )
    (row,) = collect_dicts(score_texts(make_texts_df(spark, ["a b"]), untrained_model))
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)
    assert row["score"] == pytest.approx(3 * math.log10(0.5))


def test_sample_model_outperforms_unigram_baseline_on_held_out_texts(spark, exports):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_sample_rows(exports["sf0.01"], "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    ]
    baseline_rows = reference_base_scores(training_texts, texts)
    expected = [
        row | {"held_out": row["doc_id"] in held_out_ids} for row in baseline_rows
    ]
    scores_df = queries.language_model_scores(spark, exports["sf0.01"])
    assert_same_rows(scores_df.drop("score"), expected)
    beats_baseline = [
        row["score"] > row["base_score"]
        for row in collect_dicts(scores_df)
        if row["held_out"]
    ]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)
