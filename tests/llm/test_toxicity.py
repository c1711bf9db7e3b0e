import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inktrail.llm import queries
from inktrail.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from inktrail.llm.toxicity import drop_rejected, fit_chain, with_probabilities
from tests.helpers import collect_tuples
from tests.llm.corpus import random_words, make_texts_df

# Synthetic placeholder words for insults and threats.
INSULTS = ["grobnik", "flurbo", "snazzle"]
THREATS = ["zapyou", "bonkyou"]
CATEGORIES = ["insult", "threat", "severe"]


@pytest.fixture(scope="module")
def chain(spark):
    """Fit a classifier chain on texts where severe means both an insult and a threat."""
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(1200):
        insult = rng.random() < 0.3
        threat = rng.random() < 0.3
        toxic_words = [rng.choice(INSULTS)] * insult + [rng.choice(THREATS)] * threat
        texts.append(" ".join(random_words(rng, 30) + toxic_words))
        labels.append(
            (doc_id, insult, threat, (insult and threat) if doc_id % 3 else None)
        )
    labels_df = spark.createDataFrame(labels, ["doc_id", *CATEGORIES])
    return fit_chain(make_texts_df(spark, texts), labels_df, CATEGORIES)


def test_predicts_each_category_on_unseen_texts(chain):
    texts = [
        "w1 w2",
        "w1 GROBNIK!",
        "zapyou, w2",
        "flurbo bonkyou",
        "w7 " * 200_000 + "snazzle",
    ]
    predictions = (
        (np.array(chain.predict(pa.array(texts))).T > 0.5).astype(int).tolist()
    )
    assert predictions == [[0, 0, 0], [1, 0, 0], [0, 1, 0], [1, 1, 1], [1, 0, 0]]


def test_later_classifiers_use_earlier_categories_as_features(chain):
    assert [len(weights) - len(chain.words) for weights in chain.weights] == [1, 2, 3]
    assert min(chain.weights[2][-2:]) > 2


def test_chain_learns_category_without_predictive_words(spark):
    rng = random.Random(1)
    texts = [
        " ".join(random_words(rng, 20) + [f"bad{n % 40}"] * (n % 40 < 12))
        for n in range(1200)
    ]
    labels = [
        (n, int(n % 40 < 12), int(n % 40 < 12) if n < 80 else None) for n in range(1200)
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, common int, scarce int")
    docs_df = make_texts_df(spark, texts)
    test_texts = pa.array(["w1 bad3"])
    assert fit_chain(docs_df, labels_df, ["scarce"]).predict(test_texts)[0][0] < 0.5
    assert (
        fit_chain(docs_df, labels_df, ["common", "scarce"]).predict(test_texts)[1][0]
        > 0.9
    )


def test_handles_edge_cases_and_column_collisions(spark, chain):
    rows = [(None, "x"), ("", "x"), ("flurbo", "x"), ("flurbo", "x")]
    docs_df = spark.createDataFrame(rows, "text string, p_insult string")
    scored_df = with_probabilities(docs_df, chain)
    assert scored_df.columns == ["text", "p_insult", "p_threat", "p_severe"]
    assert [p > 0.5 for (p,) in collect_tuples(scored_df, "p_insult")] == [
        False,
        False,
        True,
        True,
    ]
    assert collect_tuples(drop_rejected(docs_df, chain, "insult")) == rows[:2]


def test_nothing_is_rejected_without_toxic_examples(spark):
    docs_df = make_texts_df(spark, ["some text", None])
    for labels in ([], [(0, 0), (0, 0), (1, 0), (1, None), (99, 1), (None, 1)]):
        chain = fit_chain(
            docs_df, spark.createDataFrame(labels, "doc_id long, toxic int"), ["toxic"]
        )
        assert drop_rejected(docs_df, chain, "toxic").count() == 2
    assert with_probabilities(make_texts_df(spark, []), chain).collect() == []


def test_fit_logistic_converges_to_map_estimate():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 6)) * (rng.random((300, 6)) < 0.5)
    labels = (rng.random(300) < sigmoid(dense @ np.arange(6))).astype(float)
    train_mask = np.arange(300) % 4 > 0
    prior_scales = np.array([1, 2, 3, 1, 2, 0.0])
    features = SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape)
    weights = fit_logistic(features, labels, train_mask, prior_scales)
    gradient = dense[train_mask].T @ (
        sigmoid(dense[train_mask] @ weights) - labels[train_mask]
    )
    assert weights[5] == 0
    assert np.abs(gradient[:5] + weights[:5] / prior_scales[:5] ** 2).max() < 0.02


def test_recall_and_false_positive_rate_on_sample_holdout(spark, exports):
    docs_df, labels_df = (
        queries.read_table(spark, exports["sf0.1"], t) for t in ("documents", "labels")
    )
    is_holdout = F.col("doc_id") % 5 == 0
    chain = fit_chain(docs_df, labels_df.filter(~is_holdout), ["toxic"])
    scored_df = with_probabilities(
        docs_df.join(labels_df.filter(is_holdout), "doc_id"), chain
    )
    flag_rates = dict(
        collect_tuples(
            scored_df.groupBy("toxic").agg(F.avg((F.col("p_toxic") > 0.5).cast("int")))
        )
    )
    assert flag_rates[1] > 0.9
    assert flag_rates[0] < 0.01
