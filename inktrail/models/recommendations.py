"""Document recommendations based on user-document interactions.

Teams are inferred by community detection on the user-document graph. Documents recently popular
with a user's team rank first, followed by globally popular ones. Users are never scored against all
documents, and no user-user or document-document pairs are built, so cost is linear in the history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.operators.communities import to_bidirectional_edges, find_communities
from inktrail.operators.filters import before, filter_events
from inktrail.operators.keyed import join_lookup, join_without_broadcast, top_k_per_key
from inktrail.operators.ordered import with_running_values
from inktrail.sources.scratch import materialize

HALF_LIFE_DAYS = 14
TEAM_RESOLUTION = 0.03

_USER_DOCUMENT_KEYS = ["user_id", "document_id"]
_GLOBAL_TEAM_ID = 0
_WEIGHT_UNITS = 1_000_000
_POSITIONS_PER_BLOCK = 10_000


def _hash_node_id(column: str) -> Column:
    return F.xxhash64(F.lit(column), column)


def _assign_teams(history: DataFrame) -> DataFrame:
    """Return each user's `team` and `n_used`, the number of documents in their history."""
    users = history.groupBy("user_id").agg(F.count("*").alias("n_used"))
    edges = history.select(*map(_hash_node_id, _USER_DOCUMENT_KEYS), F.lit(1)).toDF(
        "user", "document", "uses"
    )
    teams = find_communities(to_bidirectional_edges(edges), TEAM_RESOLUTION).toDF(
        "node", "team"
    )
    return join_without_broadcast(
        users.withColumn("node", _hash_node_id("user_id")), teams, ["node"]
    ).drop("node")


def _rank_team_documents(history: DataFrame, memberships: DataFrame) -> DataFrame:
    """Rank each team's documents by time-decayed popularity, returning the rank as `position`."""
    decayed_weight = F.ceil(
        _WEIGHT_UNITS * F.pow(0.5, F.col("days_ago") / HALF_LIFE_DAYS)
    )
    scores = (
        join_without_broadcast(history, memberships, ["user_id"])
        .groupBy("team", "document_id")
        .agg((-F.sum(decayed_weight)).alias("disinterest"))
    )
    order_cols = ["disinterest", "document_id"]
    return with_running_values(
        scores, ["team"], order_cols, totals={"position": F.lit(1)}
    )


def _generate_candidate_positions(memberships: DataFrame, k: int) -> DataFrame:
    """Generate `k + n_used` positions per user and team, enough for the top `k` unused documents.

    Positions are generated in blocks to avoid task skew from very active users.
    """
    max_position = F.col("n_used") + k
    block_starts = F.sequence(F.lit(1), max_position, F.lit(_POSITIONS_PER_BLOCK))
    block = F.sequence(
        "start", F.least(F.col("start") + _POSITIONS_PER_BLOCK - 1, max_position)
    )
    return (
        memberships.withColumn("start", F.explode(block_starts))
        .repartition("user_id", "start")
        .select("user_id", "team", F.explode(block).alias("position"))
    )


def recommend_documents(events: DataFrame, cutoff: date, k: int = 10) -> DataFrame:
    """For each user seen before `cutoff`, recommend the top `k` documents they have not used."""
    history = materialize(
        filter_events(before(events, cutoff), not_null=_USER_DOCUMENT_KEYS)
        .groupBy(_USER_DOCUMENT_KEYS)
        .agg(F.datediff(F.lit(cutoff), F.max("event_ts")).alias("days_ago"))
    )
    memberships = materialize(
        _assign_teams(history).withColumn(
            "team", F.explode(F.array("team", F.lit(_GLOBAL_TEAM_ID)))
        )
    )
    # Force a sort-merge join: Spark underestimates the exploded rows, and broadcasting them would
    # leave a single task to join the top of the global ranking, which matches every user.
    rankings = _rank_team_documents(history, memberships).hint("merge")
    candidates = join_lookup(
        _generate_candidate_positions(memberships, k), rankings, ["team", "position"]
    )
    unused_candidates = (
        candidates.groupBy(_USER_DOCUMENT_KEYS)
        .agg(
            F.min(F.struct(F.col("team") == _GLOBAL_TEAM_ID, "position")).alias(
                "priority"
            )
        )
        .join(history.hint("merge"), _USER_DOCUMENT_KEYS, "left_anti")
    )
    top_k = top_k_per_key(
        unused_candidates, ["user_id"], ["priority"], k, "suggestion_rank"
    )
    return top_k.select("user_id", "suggestion_rank", "document_id")
