"""Build near-duplicate clusters from the links that tasks find between two blocks of items.

Near duplicates can be linked pairwise, giving a quadratic number of links. Tasks therefore emit
only each item's link count and one item it is connected to. This takes one row per item and still
determines every cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.operators.graph import connected_components
from inktrail.operators.keyed import join_lookup

SUMMARY_SCHEMA = "representative bigint, reaches bigint, n_links bigint"


def summarize_links(
    ids: np.ndarray, copies: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    """Summarize the links (`src[i]`, `dst[i]`) as `SUMMARY_SCHEMA` rows.

    Both arrays index into `ids`, and each link must appear only once. `copies` is the number of
    rows each item represents.
    """
    degrees = np.bincount(src, copies[dst], len(ids))
    degrees += np.bincount(dst, copies[src], len(ids))
    roots = np.arange(len(ids))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    columns = [ids, min_ids[roots], degrees.astype(np.int64)]
    return pa.record_batch(columns, ["representative", "reaches", "n_links"]).filter(
        degrees > 0
    )


def assign_clusters(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add `n_links` and `component_id`, the connected component's smallest id, to all `members`.

    Each member has an `id`, a `representative` (the smallest id among its exact duplicates) and
    `copies` (their count). Exact duplicates are linked to each other. A member with a null
    representative forms a singleton cluster. `summaries` should be materialized.
    """
    components = connected_components(summaries.select("representative", "reaches"))
    link_stats = (
        summaries.select("representative", "n_links")
        .unionByName(
            components.toDF("representative", "component_id"), allowMissingColumns=True
        )
        .groupBy("representative")
        .agg(
            F.sum("n_links").alias("n_links"),
            F.min("component_id").alias("component_id"),
        )
    )
    all_members = members.withColumn(
        "representative", F.coalesce("representative", "id")
    )
    clusters = join_lookup(
        all_members, link_stats, ["representative"], "left"
    ).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0))
            + F.coalesce("copies", F.lit(1))
            - 1,
            "component_id": F.coalesce("component_id", "representative"),
        }
    )
    return clusters.drop("representative", "copies")
