"""URL classification using host and path rules and gradient-boosted trees over lexical features.

The features are lengths, depths, digit ratio, character entropy, query parameter count, and target
encodings of the host suffix and file extension. URLs are never fetched.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inktrail.llm.ranking import private_name
from inktrail.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Pseudo-count used to smooth each suffix's block rate toward the overall rate.
SMOOTHING_WEIGHT = 20

# Number of target encoding folds. A training URL's suffix statistics exclude its own fold.
FOLDS = 5

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


class Rule(NamedTuple):
    """A `verdict` for the URLs of a host and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group_index), F.lit(""))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host after the first `://` up to `/`, `?` or `#`, or empty."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def apply_rules(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add `host`, `path`, the longest matching `rule` (host plus path), and its `verdict`.

    `rule` and `verdict` are null if no rule matches. Ties go to the first rule listed. A null URL
    or one without `://` has an empty host and path. Columns with the same names are replaced.
    """
    host = extract_host(F.col(url))
    path = extract_path(F.col(url))
    matches = [
        F.when(
            F.col("host").rlike(rf"(^|\.){re.escape(rule.host)}\z")
            & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    parsed = pages.withColumns({"host": host, "path": path})
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.try_divide(
            F.length(F.replace(text, character)), F.length(text)
        )
        return acc - F.coalesce(probability * F.log2(probability), F.lit(0.0))

    return F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term
    )


def lexical_features(url: Column) -> dict[str, Column]:
    """Return features derived from the URL string alone, treating null as an empty string."""
    url = F.coalesce(url, F.lit(""))
    host, path = extract_host(url), extract_path(url)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": count_matches(host, "[^.]+"),
        "host_hyphens": count_matches(host, "-"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": F.round(
            count_matches(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)), 2
        ),
        "entropy": F.round(_entropy(url), 2),
        "n_parameters": count_matches(_extract_url_part(url, 3), "[^&]+"),
    }


def _suffixes(url: Column) -> list[Column]:
    """Return the top-level domain and the file extension, each prefixed with its type."""
    return [
        F.concat(F.lit("host "), F.substring_index(extract_host(url), ".", -1)),
        F.concat(
            F.lit("file "),
            F.lower(F.regexp_extract(extract_path(url), r"\.(\w{1,8})\z", 1)),
        ),
    ]


def _out_of_fold_counts(fold_counts: DataFrame) -> DataFrame:
    """Return out-of-fold counts per suffix and fold, scaled to the size of the full dataset."""
    suffix_window = Window.partitionBy("suffix")
    scale = FOLDS / (FOLDS - 1)
    counts = [
        ((F.sum(name).over(suffix_window) - F.col(name)) * scale).alias(name)
        for name in ("seen", "blocked")
    ]
    return fold_counts.select(F.struct("suffix", "fold").alias("suffix"), *counts)


def _with_features(
    pages: DataFrame,
    url: str,
    join_keys: list[Column],
    suffix_counts: DataFrame,
    base_rate: float,
    output_col: str,
) -> DataFrame:
    """Add the feature vector. Join keys missing from `suffix_counts` fall back to `base_rate`."""
    features, temp_cols = list(lexical_features(F.col(url)).values()), []
    for join_key in join_keys:
        key_col, total_col, blocked_col = aliases = [
            private_name(column) for column in suffix_counts.columns
        ]
        pages = pages.join(
            suffix_counts.toDF(*aliases), join_key == F.col(key_col), "left"
        )
        block_rate = (F.col(blocked_col) + SMOOTHING_WEIGHT * base_rate) / (
            F.col(total_col) + SMOOTHING_WEIGHT
        )
        features += [
            F.coalesce(F.log1p(total_col), F.lit(0)),
            F.coalesce(block_rate, F.lit(base_rate)),
        ]
        temp_cols += aliases
    vector = array_to_vector(F.array(*[feature.cast("double") for feature in features]))
    return pages.withColumn(output_col, vector).drop(*temp_cols)


@dataclass(frozen=True)
class UrlModel:
    """A fitted GBT model, per-suffix counts, and the `base` block rate of the labelled URLs.

    If the labels contain only one class, no trees are trained and every URL gets the base rate.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    base: float

    def with_scores(self, pages: DataFrame, url: str = "url") -> DataFrame:
        """Add or replace `p_block`, the probability that a URL should be blocked, on every row."""
        if self.trees is None:
            return pages.withColumn("p_block", F.lit(self.base))
        features_col = self.trees.getFeaturesCol()
        probability_col = self.trees.getProbabilityCol()
        join_keys = _suffixes(F.col(url))
        featurized = _with_features(
            pages, url, join_keys, self.suffixes, self.base, features_col
        )
        p_block = vector_to_array(F.col(probability_col))[1]
        return (
            self.trees.transform(featurized)
            .withColumn("p_block", p_block)
            .drop(features_col, probability_col)
        )


def fit_url_model(
    labelled: DataFrame,
    blocked: Column,
    *,
    max_examples: int = 100_000,
    n_trees: int = 16,
    depth: int = 4,
    url: str = "url",
) -> UrlModel:
    """Fit a URL model on the deduplicated rows where the boolean `blocked` is not null.

    Suffix statistics use all of these rows. The trees are fitted on at most `max_examples`, sampled
    by URL hash. Training uses out-of-fold statistics to prevent target leakage through rare
    suffixes. If there are no labelled rows, the model blocks nothing.
    """
    examples = labelled.select(
        F.col(url).alias("url"), blocked.cast("int").alias("label")
    )
    examples = materialize(examples.filter(F.col("label").isNotNull()).distinct())
    suffixes = _suffixes(F.col("url"))
    fold = F.pmod(F.xxhash64("url"), F.lit(FOLDS)).alias("fold")
    fold_counts = materialize(
        examples.select(F.explode(F.array(*suffixes)).alias("suffix"), fold, "label")
        .groupBy("suffix", "fold")
        .agg(F.count("*").alias("seen"), F.sum("label").alias("blocked"))
    )
    totals = [F.sum(name).alias(name) for name in ("seen", "blocked")]
    suffix_counts = materialize(fold_counts.groupBy("suffix").agg(*totals))
    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0, 1):
        return UrlModel(None, suffix_counts, base_rate)

    estimator = GBTClassifier(
        featuresCol=private_name("features"), predictionCol="", seed=0
    )
    estimator.setParams(maxIter=n_trees, maxDepth=depth, stepSize=0.2)
    estimator.setProbabilityCol(private_name("scores")).setRawPredictionCol("")
    sample = examples.orderBy(F.xxhash64("url"), "url", "label").limit(max_examples)
    join_keys = [F.struct(suffix.alias("suffix"), fold) for suffix in suffixes]
    features_col = estimator.getFeaturesCol()
    featurized = _with_features(
        sample,
        "url",
        join_keys,
        _out_of_fold_counts(fold_counts),
        base_rate,
        features_col,
    )
    # Use a single sorted partition so that split points, and thus the trees, are deterministic.
    training = materialize(
        featurized.repartition(1).sortWithinPartitions("url", "label").drop("url")
    )
    return UrlModel(estimator.fit(training), suffix_counts, base_rate)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    url: str = "url",
    cutoff: float = 0.5,
) -> DataFrame:
    """Add `p_block` and the `apply_rules` columns, using the model's `verdict` if no rule matches.

    Rows are classified independently. Duplicate rows, null URLs and other columns are preserved.
    """
    model_verdict = F.when(F.col("p_block") > cutoff, BLOCK).otherwise(ALLOW)
    annotated = apply_rules(model.with_scores(pages, url), rules, url)
    return annotated.withColumn("verdict", F.coalesce("verdict", model_verdict))
