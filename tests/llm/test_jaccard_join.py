import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from inktrail.llm import queries, token_groups
from inktrail.llm.jaccard_join import cluster_by_jaccard, deduplicate_by_cluster
from inktrail.llm.token_groups import Group, TokenSet, form_groups
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    reference_components,
    random_words,
    read_sample_rows,
    make_texts_df,
    words_of,
)


def reference_jaccard_clusters(
    texts: dict[int, str | None], shingle_words: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets[doc_id] = {
            " ".join(words[start : start + shingle_words]) for start in starts
        }

    def is_similar(left: set, right: set) -> bool:
        if 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right), 1
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    components = reference_components(shingle_sets, edges)
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id][1],
            components[doc_id][0],
        )
        for doc_id in shingle_sets
    )


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate incrementally edited texts, short small-vocabulary texts and shared-suffix texts."""
    texts = []
    for length in (6, 12, 25, 40, 80, 150, 300):
        variants = [random_words(rng, length)]
        for _ in range(40):
            words = list(rng.choice(variants))
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = random_words(rng, 1)
            variants.append(words[rng.choice([0, 0, 1]) :] or words)
        texts += variants
    texts += [random_words(rng, rng.randrange(1, 14), 2) for _ in range(120)]
    shared_suffix = random_words(rng, 70)
    texts += [random_words(rng, rng.randrange(25)) + shared_suffix for _ in range(120)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_finds_all_similar_pairs(spark, n, percent):
    texts = generate_near_duplicates(random.Random(n))
    clusters_df = cluster_by_jaccard(
        make_texts_df(spark, texts), shingle_words=n, threshold=percent / 100
    )
    assert sorted(collect_tuples(clusters_df)) == reference_jaccard_clusters(
        dict(enumerate(texts)), n, percent
    )


def test_finds_all_pairs_when_large_cluster_is_split_into_groups(spark):
    rng = random.Random(0)
    base = random_words(rng, 110)
    texts = [
        " ".join([*base[: n % 110], f"own{n}", *base[n % 110 + 1 :]])
        for n in range(700)
    ]
    texts += [" ".join(base)] * 300
    clusters_df = cluster_by_jaccard(
        make_texts_df(spark, texts), shingle_words=3, threshold=0.9
    )
    assert sorted(collect_tuples(clusters_df)) == reference_jaccard_clusters(
        dict(enumerate(texts)), 3, 90
    )


def test_handles_edge_case_rows_exact_threshold_and_column_name_collisions(spark):
    long_text = " ".join(random_words(random.Random(0), 200_000))
    nine_words = "a b c d e f g h i"
    texts = [None, None, "", " \n", "Two Words", "two\twords", "two words x", "É", "é"]
    texts += [
        nine_words,
        nine_words[:-2],
        nine_words[:-6],
        long_text,
        long_text + " more",
    ]
    rows = [*enumerate(texts), (4, "Two Words"), (9, "shorter"), (None, nine_words)]
    docs_df = spark.createDataFrame(
        [(1, *row) for row in rows], "id int, doc_id long, text string"
    )
    clusters_df = cluster_by_jaccard(docs_df)
    assert sorted(collect_tuples(clusters_df)) == reference_jaccard_clusters(
        dict(enumerate(texts)), 5, 80
    )
    deduplicated_df = deduplicate_by_cluster(docs_df, clusters_df)
    assert deduplicated_df.columns == docs_df.columns
    doc_ids = [
        doc_id
        for (doc_id,) in collect_tuples(deduplicated_df.orderBy("doc_id"), "doc_id")
    ]
    assert doc_ids == [None, 0, 1, 2, 3, 4, 6, 7, 8, 9, 11, 12]
    assert collect_tuples(deduplicated_df.filter("doc_id = 9"), "text") == [
        (nine_words,)
    ]


def test_empty_input_produces_no_clusters(spark):
    assert cluster_by_jaccard(make_texts_df(spark, [])).collect() == []


def test_groups_respect_size_limit_and_contain_only_similar_sets():
    similar_sets = [
        TokenSet(n, 1, np.append(np.arange(20), 100 + n)) for n in range(300)
    ]
    groups = list(form_groups([*similar_sets, TokenSet(300, 1, np.arange(15, 40))]))
    assert [len(group.ids) for group in groups] == [token_groups.MAX_MEMBERS, 44, 1]


def test_probes_skip_frequent_tokens_when_rare_tokens_suffice():
    group = Group.of([TokenSet(0, 1, np.arange(10))])
    token_frequencies = np.array([900, 900, 2, 900, 1, 900, 3, 900, 900, 900])
    assert sorted(group.probes(token_frequencies, Fraction(4, 5))) == [2, 6]


def test_sample_clusters_match_brute_force(spark, exports):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_sample_rows(exports["sf0.01"], "documents")
    }
    clusters_df = queries.shingle_classes(spark, exports["sf0.01"])
    assert sorted(collect_tuples(clusters_df)) == reference_jaccard_clusters(
        texts, 3, 90
    )


def test_deduplication_is_order_independent_and_keeps_null_id_rows(spark):
    longer_text = "a b c d e f g"
    other_text = "h i j k l m"
    rows = [
        (1, "a b"),
        (1, None),
        (1, longer_text),
        (2, longer_text),
        (None, other_text),
        (None, None),
    ]
    clusters_df = cluster_by_jaccard(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    for input_rows in (rows, rows[::-1]):
        docs_df = spark.createDataFrame(
            input_rows, "doc_id long, text string"
        ).coalesce(1)
        deduplicated_df = deduplicate_by_cluster(
            docs_df.selectExpr("map(1, 2) `a.b`", "*"), clusters_df
        )
        assert deduplicated_df.columns == ["a.b", "doc_id", "text"]
        expected = [(1, longer_text), (None, other_text), (None, None)]
        assert (
            sorted(collect_tuples(deduplicated_df, "doc_id", "text"), key=repr)
            == expected
        )
