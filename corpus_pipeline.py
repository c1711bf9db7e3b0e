"""Build a clean, mixed and sharded training corpus from raw documents.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is a corpus directory as described in
`inktrail.llm.queries`, and returns the input for the next stage. Stages preserve all input columns,
regardless of their names, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from inktrail.llm import (
    decontamination,
    jaccard_join,
    mixing,
    queries,
    sharding,
    toxicity,
)
from inktrail.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fit on the corpus labels.

    Null text is treated as empty.
    """
    chain = queries.fit_moderation_chain(spark, sf_dir)
    return toxicity.drop_rejected(docs, chain, "toxic", queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping each cluster's lowest id.

    Rows with no words or a null id are all kept. For a duplicate id, the longest text is kept.
    """
    return jaccard_join.deduplicate_by_cluster(
        docs, jaccard_join.cluster_by_jaccard(docs)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for ids whose text overlaps the benchmark. Rows with null text are kept."""
    overlaps = decontamination.find_overlaps(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, overlaps)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard mix, with up to three copies per row. Drop rows with no words."""
    _, _, visits = queries.build_standard_mix(docs)
    return mixing.apply_mix(docs, visits)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `curve_index`, `shard` and `slot` to all rows, including duplicates, in Hilbert order."""
    return sharding.assign_hilbert_shards(
        docs, queries.SHARD_DIMENSIONS, queries.N_SHARDS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result to shared scratch space."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
