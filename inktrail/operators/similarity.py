"""Documents with nearly the same audience, as an exact set-similarity join."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.operators.filters import filter_events
from inktrail.operators.keyed import join_lookup, join_without_broadcast
from inktrail.operators.ordered import with_running_values
from inktrail.sources.scratch import materialize

# The numbers of parts that audiences are dealt into grow by this factor.
_PARTS_GROWTH_FACTOR = 1.25

# A signature of fewer users could be shared by unrelated teams, so it also names a rare user.
_MIN_SELECTIVE_USERS = 3

# An audience that needs this many parts gets some to spare, so that it can do without thin ones.
_MIN_PARTS_FOR_SLACK = 16

# Beyond this many parts, all thin signatures of an audience count as one.
_MAX_TRACKED_PARTS = 256


def _meets_ratio(part: Column, ratio: Fraction, whole: Column) -> Column:
    return part * ratio.denominator >= whole * ratio.numerator


def _assign_audience_ids(members: DataFrame, min_users: int) -> DataFrame:
    """Each document's `size` and `audience`: the first document that has exactly its users.

    Equal sets are recognized by a 128-bit fingerprint.
    """
    fingerprint = ["size", "low_hash", "high_hash"]
    documents = (
        members.groupBy("document_id")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64(F.lit(0), "user_id")).alias("low_hash"),
            F.bit_xor(F.xxhash64(F.lit(1), "user_id")).alias("high_hash"),
        )
        .filter(F.col("size") >= min_users)
    )
    names = documents.groupBy(fingerprint).agg(F.min("document_id").alias("audience"))
    return join_without_broadcast(documents, names, fingerprint).drop(
        "low_hash", "high_hash"
    )


def _select_prefix_users(members: DataFrame, threshold: Fraction) -> DataFrame:
    """So many of each audience's users, rarest first, that similar audiences have one in common."""
    reach = members.groupBy("user_id").agg(F.count("*").alias("reach"))
    counted = join_without_broadcast(members, reach, ["user_id"])
    ranked = with_running_values(
        counted, ["audience"], ["reach", "user_id"], {"position": F.lit(1)}
    )
    rest = F.col("size") - F.col("position") + 1
    return ranked.filter(_meets_ratio(rest, threshold, F.col("size"))).select(
        "audience", "user_id"
    )


def _select_weak_signatures(hashes: DataFrame, threshold: Fraction) -> DataFrame:
    """The hashes of too few users that an audience needs in order to meet all its partners.

    A partner spoils a part by differing in two of its users. An audience with more full parts, all
    of whose hashes are telling, than any partner can spoil needs no thin ones. The others have a
    bounded number, as each is repeated for every rare user of the audience.
    """
    deal = ["audience", "size", "n_parts"]
    is_full = F.col("n_users") > _MIN_SELECTIVE_USERS
    full_parts = hashes.filter(F.col("is_whole") & is_full).groupBy(deal).count()
    spoiling_all = F.col("size") + 2 * F.col("count")
    covered = full_parts.filter(~_meets_ratio(F.col("size"), threshold, spoiling_all))
    thin = hashes.filter(F.col("n_users") < _MIN_SELECTIVE_USERS)
    needed = join_without_broadcast(thin, covered, deal, "left_anti")

    has_many = F.col("n_parts") > _MAX_TRACKED_PARTS
    as_one = (
        needed.filter(has_many).select(*deal, F.lit(True).alias("is_whole")).distinct()
    )
    return needed.filter(~has_many).unionByName(as_one, allowMissingColumns=True)


def _build_signatures(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Hashes of each part of each audience: the part as it `is_whole`, and less each of its users.

    Users are dealt by hash into so many parts that two similar audiences differ in one of them by
    one user at most (Deng et al., 2015). The larger audience decides how many, so each is dealt
    for every number that a partner could need.
    """

    def level(size: Column) -> Column:
        differing = size * (threshold.denominator - threshold.numerator)
        needed = F.floor(differing / (threshold.denominator + threshold.numerator)) + 1
        return F.ceil(F.log(_PARTS_GROWTH_FACTOR, needed)) + (
            needed >= _MIN_PARTS_FOR_SLACK
        ).cast("int")

    size = F.col("size")
    n_parts = F.col("n_parts")
    user_hash = F.xxhash64("user_id")
    levels = F.sequence(
        level(size), level(size * threshold.denominator / threshold.numerator)
    )
    counts = F.array_distinct(
        F.transform(levels, lambda n: F.floor(F.pow(_PARTS_GROWTH_FACTOR, n)))
    )
    deal = ["audience", "size", "n_parts"]
    part = ["audience", "size", "n_parts", "part"]
    dealt = members.withColumn("n_parts", F.explode(counts)).select(
        *deal, F.pmod(user_hash, n_parts).alias("part"), user_hash.alias("user_hash")
    )
    all_parts = dealt.select(deal).distinct()
    all_parts = all_parts.withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_parts - 1))
    )
    whole = (
        dealt.unionByName(all_parts, allowMissingColumns=True)
        .groupBy(part)
        .agg(
            F.coalesce(F.bit_xor("user_hash"), F.lit(0)),
            F.count("user_hash"),
            F.lit(True),
        )
        .toDF(*part, "hash", "n_users", "is_whole")
    )
    less_one = dealt.join(whole.hint("shuffle_hash"), part).select(
        *part,
        F.col("hash").bitwiseXOR(F.col("user_hash")),
        F.col("n_users") - 1,
        F.lit(False)
    )

    hashes = materialize(whole.union(less_one))
    is_telling = F.col("n_users") >= _MIN_SELECTIVE_USERS
    rarest = _select_prefix_users(members, threshold).hint("merge")
    narrowed = _select_weak_signatures(hashes, threshold).join(rarest, "audience")
    signature = F.xxhash64("n_parts", "part", "hash", "user_id").alias("signature")
    signed = hashes.filter(is_telling).unionByName(narrowed, allowMissingColumns=True)
    return materialize(signed.select("audience", "size", "is_whole", signature))


def find_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """A row for each signature that two audiences share. Every similar pair has at least one.

    A signature stands for several users together, so even within one small team, few dissimilar
    audiences share one. `members` has the `audience`, its `size` and a `user_id`.
    """
    signatures = _build_signatures(members, threshold)
    audiences = ["a.audience", "b.audience"]
    sizes = ["a.size", "b.size"]
    return (
        signatures.filter("is_whole")
        .alias("a")
        .join(signatures.alias("b"), "signature")
        .filter(F.col("a.audience") != F.col("b.audience"))
        .select(
            F.least(*audiences),
            F.greatest(*audiences),
            F.least(*sizes),
            F.greatest(*sizes),
        )
        .toDF("one", "other", "smaller", "larger")
    )


def similar_audience_documents(
    events: DataFrame, min_similarity: float = 0.8, min_users: int = 3
) -> DataFrame:
    """All pairs of documents whose common users make up `min_similarity` of their joint audience.

    Documents with identical audiences are compared once, and only expanded in the result.
    """
    threshold = Fraction(min_similarity).limit_denominator(1000)
    pair = ["document_id", "user_id"]
    everyone = materialize(filter_events(events, not_null=pair).select(pair).distinct())
    documents = materialize(_assign_audience_ids(everyone, min_users))
    audiences = documents.filter(F.col("document_id") == F.col("audience"))
    members = materialize(
        join_without_broadcast(everyone, audiences, ["document_id"]).drop("document_id")
    )

    # Stored members look small enough to broadcast long after they no longer are.
    users_of = members.select("audience", "user_id").hint("merge")
    candidates = (
        find_candidate_pairs(members, threshold)
        .filter(_meets_ratio(F.col("smaller"), threshold, F.col("larger")))
        .select("one", "other", (F.col("smaller") + F.col("larger")).alias("sizes"))
        .distinct()
    )
    probes = join_lookup(candidates, users_of.toDF("one", "user_id"), ["one"])
    common = F.col("common_users")
    joint = F.col("sizes") - F.col("common_users")
    similar = (
        join_lookup(
            probes, users_of.toDF("other", "user_id"), ["other", "user_id"], "left_semi"
        )
        .groupBy("one", "other", "sizes")
        .agg(F.count("*").alias("common_users"))
        .filter(_meets_ratio(common, threshold, joint))
        .union(audiences.select("audience", "audience", F.col("size") * 2, "size"))
    )

    documents_of = documents.select("audience", "document_id")
    expanded = join_lookup(similar, documents_of.toDF("one", "a"), ["one"])
    return (
        join_lookup(expanded, documents_of.toDF("other", "b"), ["other"])
        .filter((F.col("one") != F.col("other")) | (F.col("a") < F.col("b")))
        .select(
            F.least("a", "b").alias("document_a"),
            F.greatest("a", "b").alias("document_b"),
            "common_users",
            (common / joint).alias("similarity"),
        )
    )
