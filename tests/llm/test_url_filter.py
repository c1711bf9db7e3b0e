import random
import string

import pytest
from pyspark.sql import functions as F

from inktrail.llm import queries
from inktrail.llm.url_filter import (
    Rule,
    fit_url_model,
    classify_urls,
    lexical_features,
    apply_rules,
)
from tests.helpers import collect_dicts, collect_tuples

# All URLs in this file are synthetic.
URL_RULE_CASES = {
    "http://a.com/x": ("a.com", "/x", "com/", "allow"),
    "http://a.com": ("a.com", "", None, None),
    "http://a.com?q=/en/": ("a.com", "", None, None),
    "https://M.Example.COM/en/1#top": (
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "x://www.example.com/en/?u=y://b": (
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://É.net/fr/\n": ("É.net", "/fr/\n", "net/fr/", "block"),
    "http://a.net\n/fr/": ("a.net\n", "/fr/", None, None),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, None),
    "a.com/x": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def random_url(rng: random.Random, is_spam: bool) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    domain = random_string("aeilnrst", 4, 12)
    suffix = rng.choice(["org", "com"])
    query = ""
    if is_spam and (spam_type := rng.randrange(3)) == 0:
        domain = random_string(string.ascii_lowercase + string.digits * 3, 10, 14)
    elif is_spam and spam_type == 1:
        suffix = "win"
    elif is_spam:
        query = "?a=b&c=d&e=f"
    return f"https://{domain}.{suffix}/{random_string('aeilnrst/', 3, 30)}{query}"


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = spark.createDataFrame(
        [(url, "old") for url in URL_RULE_CASES], "url string, host string"
    )
    actual = collect_tuples(apply_rules(pages_df, queries.URL_RULES))
    assert {url: tuple(rest) for url, *rest in actual} == URL_RULE_CASES


def test_lexical_features(spark):
    pages_df = spark.createDataFrame(
        [("a://b-c.d/12/3?e=f&g#h",), ("aabb",), (None,)], "url string"
    )
    full_row, uniform_row, null_row = collect_dicts(
        pages_df.withColumns(lexical_features(F.col("url"))).drop("url")
    )
    assert list(full_row.values()) == [22, 5, 2, 1, 2, 0.14, pytest.approx(4.1), 2]
    assert uniform_row["entropy"] == 1
    assert set(null_row.values()) == {0}


def test_model_classifies_unseen_urls_and_rules_override_it(spark):
    rng = random.Random(0)
    rows = [(random_url(rng, n % 3 == 0), n % 3 == 0) for n in range(2000)]
    schema = "url string, features boolean"
    model = fit_url_model(spark.createDataFrame(rows[:1500], schema), F.col("features"))
    predictions = collect_dicts(
        classify_urls(spark.createDataFrame(rows[1500:], schema), [], model)
    )
    assert (
        sum((row["verdict"] == "block") == row["features"] for row in predictions)
        >= 490
    )

    edge_cases = [
        None,
        "",
        "https://x.win/",
        *["https://tin.win/a"] * 2,
        "a://b/" + "c" * 10**6,
    ]
    pages_df = spark.createDataFrame([(url, None) for url in edge_cases], schema)
    verdicts = collect_tuples(
        classify_urls(pages_df, [Rule("allow", "x.win")], model), "url", "verdict"
    )
    assert len(verdicts) == len(edge_cases) and {
        verdict for _, verdict in verdicts
    } == {"allow", "block"}
    assert {(edge_cases[2], "allow"), (edge_cases[3], "block")} <= set(verdicts)


def test_handles_single_class_or_empty_training_set(spark):
    pages_df = spark.createDataFrame([("http://a.org/",)], "url string")
    for train_df, verdict in [(pages_df, "block"), (pages_df.limit(0), "allow")]:
        model = fit_url_model(train_df, F.lit(True))
        assert collect_tuples(classify_urls(pages_df, [], model), "verdict") == [
            (verdict,)
        ]
    assert classify_urls(pages_df.limit(0), queries.URL_RULES, model).collect() == []


def test_classifies_every_sample_page(spark, exports):
    rows = collect_dicts(queries.url_verdicts(spark, exports["sf0.01"]))
    assert sorted(row["page_id"] for row in rows) == list(range(250))
    rule_verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    for row in rows:
        model_verdict = "block" if row["p_block"] > 0.5 else "allow"
        assert row["verdict"] == rule_verdicts.get(row["rule"], model_verdict)


def test_rare_suffixes_do_not_cause_target_leakage(spark):
    # Synthetic URLs: deep paths are blocked, apart from label noise, and every suffix is unique.
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        is_deep = rng.random() < 0.5
        url = f"http://site.test/{'a/' * (6 if is_deep else 1)}page.s{i:04}"
        rows.append((url, is_deep, is_deep != (rng.random() < 0.1), i % 3 == 0))
    urls_df = spark.createDataFrame(rows, ["url", "is_deep", "blocked", "held_out"])
    model = fit_url_model(urls_df.filter("NOT held_out"), F.col("blocked"), n_trees=4)
    predictions = collect_tuples(
        model.with_scores(urls_df.filter("held_out")), "is_deep", "p_block"
    )
    assert (
        sum(is_deep == (p_block > 0.5) for is_deep, p_block in predictions)
        / len(predictions)
        > 0.95
    )
