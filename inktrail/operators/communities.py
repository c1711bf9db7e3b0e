"""Community detection: groups of nodes that are linked mostly among themselves.

The objective is the constant Potts model (Traag et al., 2011): the total intra-community edge
weight, minus a fixed penalty for every pair of nodes in the same community. It has no global term,
so the communities found do not depend on the size of the rest of the graph.

It is optimized by the Louvain method (Blondel et al., 2008) with synchronous updates. Nodes move to
the neighbouring community with the highest gain; communities then become the nodes of a coarser
graph. Coarsening starts once the objective plateaus, so that a few unconverged nodes do not cause
repeated passes over all edges. The algorithm stops only when no move improves the objective.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.operators.graph import get_share_edges
from inktrail.operators.keyed import join_without_broadcast
from inktrail.sources.scratch import materialize

# Weights are scaled to integers by this factor, so their sums do not depend on row order.
_WEIGHT_UNITS = 10_000


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Expand (source, target, weight) rows into `node`-to-`neighbour` edges in both directions."""
    src_col, dst_col, weight_col = edges.columns
    directions = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
        for a, b in ((src_col, dst_col), (dst_col, src_col))
    ]
    return edges.select(
        F.inline(F.array(*directions)), F.col(weight_col).cast("bigint").alias("weight")
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("node") != F.col("neighbour"))
    return materialize(
        non_loop_edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
    )


def _normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Normalize weights: 1 between nodes of equal degree, rising towards 2 with the edge's count.

    An edge is down-weighted the more its endpoints differ in degree, so that a hub such as a
    service account or a company-wide document does not merge separate communities.
    """
    degrees = edges.groupBy("node").count()
    for endpoint in ("node", "neighbour"):
        edges = join_without_broadcast(
            edges, degrees.toDF(endpoint, f"{endpoint}_contacts"), [endpoint]
        )
    degree_cols = ["node_contacts", "neighbour_contacts"]
    strength = F.sqrt(F.least(*degree_cols) / F.greatest(*degree_cols)) * (
        2 - 1 / F.col("weight")
    )
    return materialize(
        edges.select(
            "node", "neighbour", F.ceil(_WEIGHT_UNITS * strength).alias("weight")
        )
    )


def _score_moves(
    edges: DataFrame, nodes: DataFrame, penalty: int, move_to_larger: bool
) -> DataFrame:
    """Compute each node's current `gain`, whether it `could_gain` more, and its `chosen` community.

    A community's `volume` is the total `size` of its nodes. In one pass, nodes move only to larger
    volumes or only to smaller ones, so that two neighbours cannot swap communities indefinitely.
    """
    volumes = nodes.groupBy("community").agg(F.sum("size").alias("volume"))
    nodes = join_without_broadcast(nodes, volumes, ["community"])
    candidates = nodes.select("node", "community", "volume").toDF(
        "neighbour", "offer", "offer_volume"
    )
    candidate_weights = (
        join_without_broadcast(edges, candidates, ["neighbour"])
        .groupBy("node", "offer", "offer_volume")
        .agg(F.sum("weight").alias("pull"))
    )
    node_penalty = F.col("size") * penalty
    current = F.struct("volume", "community")
    candidate = F.struct("offer_volume", "offer")
    move = F.struct(
        (F.col("pull") - node_penalty * F.col("offer_volume")).alias("gain"), "offer"
    )
    best_move = F.max(
        F.when(candidate > current if move_to_larger else candidate < current, move)
    )
    internal_weight = F.coalesce(
        F.sum(F.when(candidate == current, F.col("pull"))), F.lit(0)
    )
    gain = internal_weight - node_penalty * (F.col("volume") - F.col("size"))
    next_community = F.when(best_move["gain"] > gain, best_move["offer"]).otherwise(
        F.col("community")
    )
    could_gain = F.max(F.when(candidate != current, move["gain"])) > gain
    return materialize(
        join_without_broadcast(candidate_weights, nodes, ["node"])
        .groupBy(nodes.columns)
        .agg(
            gain.alias("gain"),
            could_gain.alias("could_gain"),
            next_community.alias("chosen"),
        )
    )


def _run_local_moving(
    edges: DataFrame, sizes: DataFrame, penalty: int, tolerance: float
) -> DataFrame | None:
    """Move nodes until neither direction improves the objective by the relative `tolerance`.

    Returns the best community assignment found, or None if none improves on singleton communities.
    """
    nodes = sizes.withColumn("community", F.col("node"))
    best_assignment = None
    best_objective = 0
    stalled_passes = -1
    for move_to_larger in cycle([True, False]):
        moves = _score_moves(edges, nodes, penalty, move_to_larger)
        objective, could_gain = moves.agg(
            F.sum("gain"), F.bool_or("could_gain")
        ).first()
        objective = objective or 0
        stalled_passes = (
            0 if objective > best_objective * (1 + tolerance) else stalled_passes + 1
        )
        if objective > best_objective:
            best_assignment, best_objective = nodes, objective
        if not could_gain or stalled_passes == 2:
            return best_assignment
        nodes = moves.select("node", "size", F.col("chosen").alias("community"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its community label, if it has one."""
    joined = join_without_broadcast(df, labels.toDF(column, "label"), [column], "left")
    return joined.withColumn(column, F.coalesce("label", column)).select(df.columns)


def find_communities(
    edges: DataFrame, resolution: float, tolerance: float = 0.01
) -> DataFrame:
    """Assign a `community` to every `node`, given bidirectional edges weighted by count.

    Two groups merge if the normalized edge weight between them, per pair of members, exceeds
    `resolution`. Local moving stops when two consecutive passes each improve the objective by less
    than the relative `tolerance`; with 0, it continues as long as there is any improvement.
    """
    edges = _normalize_edge_weights(_sum_edge_weights(edges))
    membership = edges.select("node", F.col("node").alias("community")).distinct()
    while True:
        membership = materialize(membership)
        sizes = membership.groupBy("community").count().toDF("node", "size")
        assignment = _run_local_moving(
            edges, sizes, round(resolution * _WEIGHT_UNITS), tolerance
        )
        if assignment is None:
            return membership
        labels = assignment.select("node", "community")
        membership = _relabel(membership, "community", labels)
        edges = _sum_edge_weights(
            _relabel(_relabel(edges, "node", labels), "neighbour", labels)
        )


def sharing_communities(events: DataFrame, resolution: float = 0.05) -> DataFrame:
    """Find each user's community in the sharing graph, weighted by share events.

    The community id is its smallest user id. `inside_share` is the fraction of the user's sent and
    received shares that stay within the community.
    """
    share_counts = materialize(
        get_share_edges(events).groupBy("sender", "recipient").count()
    )
    edges = to_bidirectional_edges(share_counts)
    # The algorithm shuffles nodes many times, so it runs on their hashes instead of their ids.
    hashed_edges = edges.withColumns(
        {name: F.xxhash64(name) for name in ("node", "neighbour")}
    )
    labels = find_communities(hashed_edges, resolution)
    users = edges.select("node", F.xxhash64("node").alias("community")).distinct()
    members = materialize(_relabel(users, "community", labels))
    communities = members.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    internal_weight = F.when(
        F.col("neighbour") == F.col("community"), F.col("weight")
    ).otherwise(0)
    internal_ratios = (
        join_without_broadcast(_relabel(edges, "neighbour", members), members, ["node"])
        .groupBy(F.col("node").alias("user_id"), "community")
        .agg((F.sum(internal_weight) / F.sum("weight")).alias("inside_share"))
    )
    return join_without_broadcast(internal_ratios, communities, ["community"]).select(
        "user_id", "community_id", "community_size", "inside_share"
    )
