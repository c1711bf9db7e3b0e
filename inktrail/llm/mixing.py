"""Mix sources to target weights using weighted fair queueing (Demers et al., 1989).

Each source is a queue of documents in random order. A document's virtual finish time is the
source's cumulative token count through that document, divided by the source's target. Sorting by
finish time interleaves the sources so that every prefix of the mix has the target proportions. The
mix is truncated at the token budget. Scheduling uses only Spark built-ins and shuffles no text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inktrail.llm.ranking import private_name
from inktrail.operators.keyed import join_lookup
from inktrail.session import shuffle_partitions
from inktrail.sources.scratch import materialize

RANGES_PER_TASK = 8


def count_words(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def _null_safe_key(*cols: str) -> Column:
    """Build a struct join key in which nulls compare equal."""
    return F.struct(*[F.col(name).alias(f"part_{i}") for i, name in enumerate(cols)])


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: int, max_repeats: int = 3
) -> DataFrame:
    """Allocate `budget` tokens by weight, returning `source`, `source_size` and `target`.

    `sizes` has the `source` and `size` of every document, and `weights` a `weight` per `source`.
    Each target is capped at `max_repeats` times the source size. The excess is redistributed by
    weight, so the targets fall short of the budget only if all sources are exhausted. Null is
    treated as a regular source. A source without a positive weight gets a target of 0.
    """
    join_key = _null_safe_key("source").alias("queue")
    totals = sizes.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")
    )
    lookup = weights.groupBy(join_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        totals.select("*", join_key).join(lookup, "queue", "left").drop("queue")
    )
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.col("source_size") * float(max_repeats)

    # Water-filling: raise the level (tokens per unit of weight) until no more sources are capped.
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        capped_tokens, active_weight = sources.agg(
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not active_weight
            or (next_level := (budget - capped_tokens) / active_weight) <= level
        ):
            target = F.least(capacity, weight * level).alias("target")
            return sources.select("source", "source_size", target)
        level = next_level


def _with_cumulative_size(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the inclusive running total of `size` per key, ordered by `bucket` and then `order_by`.

    `bucket` splits each key into a bounded number of ranges that are sorted and summed separately.
    """
    cols = [*keys, "part"]
    df = df.withColumn("part", bucket)
    totals = df.groupBy(*cols).agg(F.sum("size").alias("size"))
    running_total = F.sum("size").over(Window.partitionBy(*keys).orderBy("part"))
    offsets = totals.select(*cols, (running_total - F.col("size")).alias("start"))
    window = (
        Window.partitionBy(*cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = df.withColumn(output_col, F.sum("size").over(window)).join(offsets, cols)
    return summed.withColumn(output_col, F.col(output_col) + F.col("start")).drop(
        "part", "start"
    )


def build_mix_schedule(
    sizes: DataFrame, targets: DataFrame, budget: int, seed: int = 0
) -> DataFrame:
    """Return the `doc_id`, `source`, `size`, `epoch`, `finish_time` and token `offset` per sample.

    `sizes` has the `doc_id`, `source` and `size` of every document; `targets` comes from
    `compute_source_targets`. Each source is reshuffled every epoch and sampled until it reaches its
    target, so it ends within one document of that target. The mix never exceeds the budget.
    Documents are never split, and empty ones are skipped. The result is deterministic for a given
    seed regardless of input partitioning; ties in finish time are broken by source, epoch and id.
    """
    n_ranges = RANGES_PER_TASK * shuffle_partitions(sizes.sparkSession)
    join_key = _null_safe_key("source").alias("queue")
    epochs = F.ceil(F.col("target") / F.col("source_size")).cast("int").alias("epochs")
    active_sources = targets.filter(F.col("target") > 0).select(
        join_key, "target", epochs
    )
    documents = sizes.filter(F.col("size") > 0).select(
        join_key, "doc_id", "source", "size"
    )
    samples = (
        join_lookup(documents, active_sources, ["queue"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .withColumn("draw", F.xxhash64("doc_id", "epoch", F.lit(seed)))
    )

    # Hashes are uniform, as are tokens over virtual time, so equal-width buckets avoid skew.
    hash_bucket = F.struct("epoch", F.floor(F.col("draw") / 2.0**64 * n_ranges))
    sums = _with_cumulative_size(
        samples, ["queue"], hash_bucket, ["draw", "doc_id", "size"], "sent"
    )
    finish_time = (F.col("sent") / F.col("target")).alias("finish_time")
    queued = materialize(
        sums.filter(F.col("sent") - F.col("size") < F.col("target")).select(
            "doc_id", "source", "size", "epoch", finish_time
        )
    )
    time_bucket = F.floor(F.atan("finish_time") * n_ranges)
    order_by = ["finish_time", "source", "epoch", "doc_id"]
    mix = _with_cumulative_size(queued, [], time_bucket, order_by, "spent").filter(
        F.col("spent") <= budget
    )
    return mix.select(*queued.columns, (F.col("spent") - F.col("size")).alias("offset"))


def compute_document_sizes(
    docs: DataFrame, size: Column, key_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Compute and materialize the `doc_id`, `source` and `size` of each document.

    Rows with the same key and source are treated as one document, and their sizes are summed.
    """
    row_sizes = docs.select(key_col, source_col, size).toDF("doc_id", "source", "size")
    return materialize(
        row_sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )


def apply_mix(
    docs: DataFrame,
    mix: DataFrame,
    key_col: str = "doc_id",
    source_col: str = "source",
    offset_col: str | None = None,
) -> DataFrame:
    """Return each row of `docs`, with all its columns, once per occurrence in the mix.

    If `offset_col` is set, that column holds the number of tokens preceding each sample. Sorting by
    it preserves the target proportions throughout the output.
    """
    tmp_key = private_name("document")
    tmp_offset = private_name("offset")
    samples = mix.select(_null_safe_key("doc_id", "source"), "offset").toDF(
        tmp_key, tmp_offset
    )
    sampled_docs = docs.join(
        samples, _null_safe_key(key_col, source_col) == F.col(tmp_key)
    )
    if offset_col:
        sampled_docs = sampled_docs.withColumn(offset_col, F.col(tmp_offset))
    return sampled_docs.drop(tmp_key, tmp_offset)
