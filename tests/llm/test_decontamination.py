import random
import re
from itertools import combinations

import numpy as np
import pytest

from inktrail.llm import queries
from inktrail.llm.bloom import build_bloom_filter, probe_bloom_filter
from inktrail.llm.decontamination import (
    SEED_MASKS,
    MIN_ITEM_WORDS,
    MAX_SUBSTITUTIONS,
    WINDOW_WORDS,
    drop_contaminated,
    find_overlaps,
)
from tests.helpers import collect_tuples
from tests.llm.corpus import random_words, read_sample_rows, make_texts_df


def reference_overlaps(doc: list[str], item: list[str]) -> bool:
    span = min(len(item), WINDOW_WORDS)
    for offset in range(-len(item), len(doc)):
        matches = [
            0 <= offset + i < len(doc) and doc[offset + i] == word
            for i, word in enumerate(item)
        ]
        max_matches = max(
            sum(matches[start : start + span]) for start in range(len(item))
        )
        if (
            span >= MIN_ITEM_WORDS
            and max_matches >= span - span * MAX_SUBSTITUTIONS // WINDOW_WORDS
        ):
            return True
    return False


@pytest.mark.parametrize("span", range(MIN_ITEM_WORDS, WINDOW_WORDS + 1))
def test_seed_masks_cover_all_substitution_patterns(span):
    for substituted_positions in combinations(
        range(span), span * MAX_SUBSTITUTIONS // WINDOW_WORDS
    ):
        assert any(
            all(
                bit == "0" or start + offset not in substituted_positions
                for offset, bit in enumerate(mask)
            )
            for mask in SEED_MASKS
            for start in range(span - len(mask) + 1)
        )


def test_edited_passage_overlaps_match_brute_force(spark):
    rng = random.Random(0)
    items = [
        random_words(rng, length, 30) for length in (5, 8, 9, 11, 14, 16, 17, 25, 40)
    ]
    docs = []
    for _ in range(250):
        passage = rng.choice(items)[rng.choice([0, 0, 1, 4]) :]
        substitution_rate = rng.choice([0, 0.1, 0.2, 0.3])
        edited = [
            "other" if rng.random() < substitution_rate else word for word in passage
        ]
        prefix, suffix = (random_words(rng, rng.choice([0, 12]), 30) for _ in range(2))
        docs.append(prefix + edited + suffix)
    expected = {
        (doc_id, item_id)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if reference_overlaps(doc, item)
    }
    benchmark_df = make_texts_df(spark, map(" ".join, items), "item_id")
    overlaps_df = find_overlaps(make_texts_df(spark, map(" ".join, docs)), benchmark_df)
    assert set(collect_tuples(overlaps_df, "doc_id", "item_id")) == expected
    assert 80 < len(expected) < 200


def test_overlap_spans_with_edge_case_rows_and_column_name_collisions(spark):
    item = " ".join(f"t{n}" for n in range(20))
    long_text = (
        "filler " * 500_000
        + item.upper().replace(" ", ",\n").replace("T9", "x")
        + " end"
    )
    rows = [
        (0, None),
        (1, ""),
        (2, item),
        (2, item),
        (3, long_text),
        (None, "clean text"),
    ]
    docs_df = spark.createDataFrame(rows, ["doc_id", "text"]).selectExpr(
        "*", "'s' seed", "7 item_id"
    )
    overlaps_df = find_overlaps(
        docs_df, make_texts_df(spark, [item, None, "", "clean text"], "item_id")
    )
    assert sorted(collect_tuples(overlaps_df)) == [
        (2, 0, 0, 19, 16),
        (3, 0, 500_000, 500_019, 15),
    ]
    clean_rows = collect_tuples(drop_contaminated(docs_df, overlaps_df))
    assert set(clean_rows) == {
        (0, None, "s", 7),
        (1, "", "s", 7),
        (None, "clean text", "s", 7),
    }


def test_empty_inputs_produce_no_overlaps(spark):
    texts = [" ".join("abcdefghijklmnopqrst")]
    assert (
        find_overlaps(
            make_texts_df(spark, texts), make_texts_df(spark, [], "item_id")
        ).count()
        == 0
    )
    assert (
        find_overlaps(
            make_texts_df(spark, []), make_texts_df(spark, texts, "item_id")
        ).count()
        == 0
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 200_000)
    bloom_filter = build_bloom_filter(
        spark.createDataFrame(hashes[:1000].tolist(), "long"), "value"
    )
    hit_indices = probe_bloom_filter(bloom_filter, hashes.view(np.uint64))
    assert hit_indices[:1000].tolist() == list(range(1000))
    assert len(hit_indices) < 1030


def test_flags_exactly_the_sample_documents_quoting_benchmark_items(spark, exports):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = read_sample_rows(exports["sf0.01"], "benchmark")
    item_prefixes = [" ".join(normalize_text(item).split()[:13]) for item in items]
    expected = {
        doc["doc_id"]: any(prefix in text for prefix in item_prefixes)
        for doc in read_sample_rows(exports["sf0.01"], "documents")
        for text in [normalize_text(doc)]
    }
    contamination_df = queries.benchmark_contamination(spark, exports["sf0.01"])
    assert dict(collect_tuples(contamination_df, "doc_id", "contaminated")) == expected
    assert any(expected.values())
