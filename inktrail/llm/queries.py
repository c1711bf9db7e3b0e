"""Queries that run each operator on a full corpus table with production settings.

The corpus directory contains the Parquet datasets `documents` (doc_id, text, lang, source,
n_chars), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text), `pages` (page_id, url,
html) and `embeddings` (vec_id, embedding, label).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    jaccard_join,
    lm_scoring,
    mixing,
    sharding,
    token_counts,
    toxicity,
    url_filter,
)
from inktrail.llm.ranking import with_rank
from inktrail.llm.url_filter import ALLOW, BLOCK, Rule
from inktrail.operators.keyed import join_lookup
from inktrail.session import configure

# Arrow batch size for text sent to Python. The JVM and Python each hold several off-heap copies.
ARROW_BATCH_BYTES = "5m"

TOXICITY_THRESHOLD = 0.5

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3

# Documents whose id hashes to the held-out fold are scored but excluded from LM training.
LM_FOLDS, HELD_OUT_FOLD = 7, 2

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

N_SHARDS = 40
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
BYTES_PER_RECORD = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read a Parquet table from the corpus directory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def fit_moderation_chain(
    spark: SparkSession, data_dir: str
) -> toxicity.ClassifierChain:
    """Fit a classifier chain on the `junk` and `toxic` labels, in that order."""
    labels = read_table(spark, data_dir, "labels").withColumn(
        "junk", F.col("quality") == 0
    )
    return toxicity.fit_chain(
        read_table(spark, data_dir, "documents"), labels, ["junk", "toxic"]
    )


def build_standard_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document sizes, source targets and a mix schedule budgeted at the corpus word count."""
    sizes = mixing.compute_document_sizes(docs, mixing.count_words("text"))
    budget = sizes.agg(F.sum("size")).first()[0] or 0
    sources = with_rank(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")], "turn"
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[F.col("turn") % len(SOURCE_WEIGHTS)]
    weights = sources.withColumn("weight", weight)
    targets = mixing.compute_source_targets(sizes, weights, budget, MAX_REPEATS)
    return sizes, targets, mixing.build_mix_schedule(sizes, targets, budget)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and classifier chain probabilities."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_probabilities(docs, fit_moderation_chain(spark, data_dir))
    is_toxic = F.col("p_toxic") > TOXICITY_THRESHOLD
    return scored.select("doc_id", is_toxic.alias("toxic"), "p_toxic", "p_junk")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, using the tokenizer in `$TOKENIZER_DIR`."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    docs = read_table(spark, data_dir, "documents").select("doc_id", n_bytes, "text")
    counts = token_counts.with_token_counts(docs, model_path).drop("text")
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target.

    An id that occurs in several sources, including the null source, is a separate document in each.
    """
    sizes, targets, schedule = build_standard_mix(
        read_table(spark, data_dir, "documents")
    )
    doc_key = F.struct("doc_id", "source").alias("document")
    sample_stats = schedule.groupBy(doc_key).agg(
        F.sum("size").alias("taken"), F.min("offset").alias("first_offset")
    )
    source_key = F.struct("source").alias("queue")
    source_targets = targets.select(source_key, "source_size", "target")
    documents = join_lookup(
        sizes.select("*", source_key, doc_key), source_targets, ["queue"]
    )
    return documents.join(sample_stats, "document", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "source",
        "first_offset",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % LM_FOLDS
    held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    model = lm_scoring.train_language_model(docs.filter(~held_out))
    return lm_scoring.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, training a tree model on rule-labeled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.fit_url_model(
        url_filter.apply_rules(pages, URL_RULES), blocked=F.col("verdict") == BLOCK
    )
    return url_filter.classify_urls(pages, URL_RULES, model).select(
        "page_id", "host", "path", "rule", "verdict", "p_block"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Identical texts are adjacent within a Hilbert cell."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + BYTES_PER_RECORD).alias("size"),
        F.crc32(text).alias("text_crc32"),
        *SHARD_DIMENSIONS,
    )
    tie_cols = ["text_crc32", "doc_id"]
    return sharding.assign_hilbert_shards(
        docs, SHARD_DIMENSIONS, N_SHARDS, ties=tie_cols
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that have the same label and a cosine similarity of at least 0.93."""
    embeddings = read_table(spark, data_dir, "embeddings")
    clusters = embedding_dedup.cluster_by_cosine(embeddings, 0.93, within="label")
    return clusters.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and longest overlap."""
    docs = read_table(spark, data_dir, "documents")
    overlaps = decontamination.find_overlaps(
        docs, read_table(spark, data_dir, "benchmark")
    )
    overlap_stats = overlaps.groupBy("doc_id").agg(
        F.count_distinct("item_id").alias("n_items"),
        F.max(F.col("last_word") - F.col("first_word") + 1).alias("longest_overlap"),
    )
    doc_stats = docs.select("doc_id").join(overlap_stats, "doc_id", "left")
    contaminated = F.col("n_items").isNotNull().alias("contaminated")
    counts = [
        F.coalesce(name, F.lit(0)).alias(name)
        for name in ("n_items", "longest_overlap")
    ]
    return doc_stats.select("doc_id", contaminated, *counts)


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.cluster_by_jaccard(docs, shingle_words=3, threshold=0.9)
