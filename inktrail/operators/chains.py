"""Shortest paths from each document's owner through shares and reshares.

All documents are traversed together using iterative joins. Most users receive a document from a
single sender, so paths through them are first compressed by pointer doubling. The traversal then
needs only one iteration per multi-sender node on the longest chain, and each document is removed
from the working set as soon as it converges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.operators.graph import get_share_edges
from inktrail.operators.keyed import join_lookup
from inktrail.sources.scratch import materialize, scratch_folder

_DOCUMENT_USER_KEYS = ["document_id", "user_id"]
_DOCUMENT_SOURCE_KEYS = ["document_id", "source"]


def _compress_single_sender_paths(edges: DataFrame) -> DataFrame:
    """Extend each edge backwards until its `source` is not a relay (a user with a single sender).

    Edges in a cycle of relays never resolve, but they are unreachable from the owner anyway.
    """
    relay_flags = edges.groupBy(_DOCUMENT_USER_KEYS).agg(
        (F.count("*") == 1).alias("to_relay")
    )
    edges = join_lookup(edges, relay_flags, _DOCUMENT_USER_KEYS)
    edges = join_lookup(
        edges,
        relay_flags.toDF(*_DOCUMENT_SOURCE_KEYS, "from_relay"),
        _DOCUMENT_SOURCE_KEYS,
        "left",
    )
    edges, prev_n_pending = materialize(edges), None
    while (n_pending := edges.filter("from_relay").count()) not in (0, prev_n_pending):
        predecessor = F.struct("source", "hops", "from_relay").alias("earlier")
        relay_in_edges = (
            edges.filter("to_relay")
            .select(*_DOCUMENT_USER_KEYS, predecessor)
            .toDF(*_DOCUMENT_SOURCE_KEYS, "earlier")
        )
        updated_cols = {
            "source": F.coalesce("earlier.source", "source"),
            "hops": F.col("hops") + F.coalesce("earlier.hops", F.lit(0)),
            "from_relay": F.col("earlier.from_relay"),
        }
        joined = join_lookup(edges, relay_in_edges, _DOCUMENT_SOURCE_KEYS, "left")
        edges = materialize(joined.withColumns(updated_cols).drop("earlier"))
        prev_n_pending = n_pending
    return edges


def share_chain_depth(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Return every user reachable from each document's owner, with the minimum number of `hops`.

    `via_user_id` is the last sender on a shortest path, with ties broken by the smallest ID.
    """
    owners = documents.select("document_id", "owner_user_id").dropna()
    edges = materialize(
        join_lookup(get_share_edges(events).distinct(), owners, ["document_id"])
        .filter(F.col("recipient") != F.col("owner_user_id"))
        .select(
            "document_id",
            "owner_user_id",
            F.col("sender").alias("source"),
            F.col("recipient").alias("user_id"),
            F.lit(1).alias("hops"),
            F.col("sender").alias("via_user_id"),
        )
    )
    edges = _compress_single_sender_paths(edges)

    output_cols = [*_DOCUMENT_USER_KEYS, "hops", "via_user_id"]
    visited = edges.filter(F.col("source") == F.col("owner_user_id"))
    visited = visited.select(*output_cols, F.lit(True).alias("is_new"))
    converged_dir = scratch_folder(events.sparkSession)
    while not (frontier := visited.filter("is_new")).isEmpty():
        sources = frontier.select(*_DOCUMENT_USER_KEYS, "hops").toDF(
            *_DOCUMENT_SOURCE_KEYS, "hops_before"
        )
        candidates = join_lookup(edges, sources, _DOCUMENT_SOURCE_KEYS).select(
            *_DOCUMENT_USER_KEYS,
            F.col("hops") + F.col("hops_before"),
            "via_user_id",
            F.lit(True),
        )
        active_documents = frontier.select("document_id").distinct()
        converged = join_lookup(visited, active_documents, ["document_id"], "left_anti")
        converged.write.mode("append").parquet(converged_dir)
        visited = materialize(
            join_lookup(visited, active_documents, ["document_id"], "left_semi")
            .select(*output_cols, F.lit(False).alias("is_new"))
            .union(candidates)
            .groupBy(_DOCUMENT_USER_KEYS)
            .agg(F.min(F.struct("hops", "via_user_id", "is_new")).alias("best"))
            .select(*_DOCUMENT_USER_KEYS, "best.*")
        )
    previously_converged = events.sparkSession.read.schema(visited.schema).parquet(
        converged_dir
    )
    return previously_converged.union(visited).select(output_cols)
