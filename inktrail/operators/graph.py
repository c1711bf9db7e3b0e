"""Connected components and PageRank on the user sharing graph.

Every iteration is a join and an aggregation over edges. Neighbours are never collected into a list,
and intermediate results are written to shared scratch space to truncate the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.operators.keyed import join_lookup, join_without_broadcast
from inktrail.operators.sharing import filter_shares_with_recipient
from inktrail.sources.scratch import materialize, make_materializer

CHECKPOINT_INTERVAL = 5

# Virtual node for all dangling nodes (users with no outgoing edges). Real node ids start at zero.
_DANGLING_NODE_ID = -1


def get_share_edges(events: DataFrame) -> DataFrame:
    """Return each share's `sender`, `recipient` and document, skipping self-shares and empty users."""
    sender = F.col("user_id")
    recipient = F.col("shared_with_user_id")
    return (
        filter_shares_with_recipient(events)
        .filter((sender != "") & (sender != recipient))
        .select(sender.alias("sender"), recipient.alias("recipient"), "document_id")
    )


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add `lowest`, the minimum of each edge's `endpoint` node and that node's neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    return join_lookup(edges, min_neighbours, [endpoint], "left").withColumn(
        "lowest", F.coalesce("lowest", endpoint)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to one root, and every root only to itself."""
    pointers = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    conflict_flags = pointers.groupBy("node").agg(
        (F.min("low") != F.max("low")).alias("undecided")
    )
    return conflict_flags.filter("undecided").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with `component_id`, its smallest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so the number of
    iterations grows logarithmically with path length. Self-loops are ignored. `edge_list` is read
    several times, so it should be materialized.
    """
    endpoints = edge_list.columns
    ordered = edge_list.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = ordered.filter(F.col("high") != F.col("low"))
    checkpoint = make_materializer(edge_list)
    while not _is_star_forest(edges):
        large_star = _with_min_neighbour(edges, "low").select(
            "high", F.col("lowest").alias("low")
        )
        child_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = checkpoint(
            _with_min_neighbour(large_star.distinct(), "high").select(
                child_node.alias("high"), F.col("lowest").alias("low")
            )
        )
    return edges.select(
        F.explode(F.array("high", "low")).alias("node"),
        F.col("low").alias("component_id"),
    ).distinct()


def sharing_components(events: DataFrame) -> DataFrame:
    """Find each user's connected component in the undirected sharing graph.

    The component id is its smallest user id.
    """
    edges = materialize(
        get_share_edges(events).select("sender", "recipient").distinct()
    )
    members = connected_components(edges).withColumnRenamed("node", "user_id")
    sizes = members.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return join_lookup(members, sizes, ["component_id"]).select(
        *members.columns, "component_size"
    )


def _build_transition_matrix(
    edges: DataFrame, users: DataFrame, n_users: int, damping: float
) -> DataFrame:
    """Build one PageRank step: a `target` receives `weight` times a `source`'s score, plus `bonus`.

    A virtual node holds the total score of all dangling nodes. It receives a copy of their incoming
    contributions and links to every user, so no iteration needs a global sum.
    """
    is_dangling = (F.col("n_recipients") == 0).cast("int").alias("is_dead_end")
    senders = users.select(
        F.col("user_id").alias("sender"),
        F.col("node").alias("source"),
        F.try_divide(F.lit(damping), "n_recipients").alias("weight"),
    )
    recipients = users.select(
        F.col("user_id").alias("recipient"), F.col("node").alias("target"), is_dangling
    )
    weighted_edges = join_without_broadcast(edges, senders, ["sender"])
    edge_transitions = join_without_broadcast(weighted_edges, recipients, ["recipient"])
    virtual_source_cols = [
        F.lit(_DANGLING_NODE_ID),
        F.lit(damping / n_users),
        F.lit((1 - damping) / n_users),
    ]
    to_users = edge_transitions.select(
        "target", "is_dead_end", "source", "weight", F.lit(0.0).alias("bonus")
    ).union(recipients.select("target", "is_dead_end", *virtual_source_cols))
    to_virtual_node = to_users.groupBy("source").agg(
        F.lit(_DANGLING_NODE_ID).alias("target"),
        *[
            F.sum(F.col(name) * F.col("is_dead_end")).alias(name)
            for name in ("weight", "bonus")
        ],
    )
    return to_users.drop("is_dead_end").unionByName(to_virtual_node)


def sharing_influence(
    events: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each user's PageRank and in-degree over the distinct sender-to-recipient edges."""
    edges = materialize(
        get_share_edges(events).select("sender", "recipient").distinct()
    )
    users = materialize(
        edges.select(
            F.posexplode(F.array("sender", "recipient")).alias("end", "user_id")
        )
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("end") == 0).alias("n_recipients"),
            F.count_if(F.col("end") == 1).alias("n_senders"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    n_users = max(users.count(), 1)
    transitions = materialize(_build_transition_matrix(edges, users, n_users, damping))

    scores = users.select(
        F.col("node").alias("source"), F.lit(1 / n_users).alias("score")
    )
    n_dangling = F.count_if(F.col("n_recipients") == 0)
    scores = scores.union(users.select(F.lit(_DANGLING_NODE_ID), n_dangling / n_users))
    for iteration in range(1, iterations + 1):
        scores = (
            join_without_broadcast(transitions, scores, ["source"])
            .groupBy("target")
            .agg(F.sum(F.col("weight") * F.col("score") + F.col("bonus")))
            .toDF("source", "score")
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    user_scores = join_without_broadcast(scores.toDF("node", "score"), users, ["node"])
    return user_scores.select("user_id", "score", "n_senders")
