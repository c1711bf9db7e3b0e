"""Exact Jaccard self-join over word shingles, using a token-group matrix (Li et al., 2021).

1. Deduplicate documents with identical sets and filter out those with too many unique shingles.
2. Partition the rest into bounded groups of similar sets, each stored with its token union.
3. Use the matrix, which records the tokens in each group, to find a document's candidate groups.
4. A document's overlap with a group's union is an upper bound on its overlap with every member.
   Compare against the members exactly only if that bound meets the threshold.

No step approximates or truncates, so every link (similar pair) is found. Tokens are 64-bit shingle
hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inktrail.llm.batches import (
    Batches,
    to_list_array,
    split_large_batches,
    sanitize_text,
)
from inktrail.llm.bloom import bloom_filter_join
from inktrail.llm.links import SUMMARY_SCHEMA, assign_clusters, summarize_links
from inktrail.llm.ranking import private_name
from inktrail.llm.token_groups import (
    GROUP_SCHEMA,
    GROUP_TYPE,
    Group,
    TokenSet,
    form_groups,
    min_required_overlap,
)
from inktrail.llm.words import tokenize_whitespace, window_hashes
from inktrail.operators.keyed import join_lookup
from inktrail.session import temporary_settings
from inktrail.sources.scratch import materialized, make_materializer

# Sets are sorted by this many of their smallest tokens, which similar sets are likely to share.
_SORTED_TOKENS = 8

_GROUPS_PER_BATCH = 64
_GROUP_STATS_COLUMNS = ["group_id", "smallest", "largest", "weight"]
_GROUP_STATS_SCHEMA = ", ".join(f"{name} bigint" for name in _GROUP_STATS_COLUMNS)

# Every step materializes its result, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct `n`-word shingle hashes in ascending order.

    A non-blank text with fewer than `n` words produces a single shingle.
    """
    words = tokenize_whitespace(texts)
    hashes, starts = words.spread_out(words.hashes(), n - 1, 0)
    shingles = window_hashes(hashes, list(range(n))).view(np.int64)
    counts = np.maximum(words.lengths - n + 1, words.lengths > 0)
    for start, count in zip(starts.tolist(), counts.tolist()):
        sorted_hashes = np.sort(shingles[start : start + count])
        is_first = np.ones(count, bool)
        np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
        yield sorted_hashes[is_first]


def _build_sketches(texts: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Compute each set's `size`, `fingerprint`, prefix (`lowest`) and mismatch budget (`spare`).

    A set can have up to `size - min_required_overlap` unmatched tokens. If the sorted prefixes of
    two similar sets each extend k tokens past that number, they share at least k tokens (Wang et
    al., 2012). Here k grows with the set size, because chance overlap with other sets does too.
    """

    def get_extension(sizes: np.ndarray) -> np.ndarray:
        return 8 + sizes // 16

    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_large_batches(batches):
            sets = list(shingle_sets(batch["text"], n))
            sizes = np.array([len(tokens) for tokens in sets], np.int64)
            min_overlap = min_required_overlap(sizes, threshold)
            prefix_sizes = np.minimum(sizes - min_overlap + get_extension(sizes), sizes)
            prefixes = np.concatenate(
                [tokens[:count] for tokens, count in zip(sets, prefix_sizes)]
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": sizes,
                    "fingerprint": [xxhash.xxh3_128_digest(tokens) for tokens in sets],
                    "spare": prefix_sizes
                    - np.minimum(get_extension(min_overlap), min_overlap),
                    "lowest": to_list_array(prefixes, prefix_sizes),
                }
            )

    schema = (
        "id bigint, size bigint, fingerprint binary, spare bigint, lowest array<bigint>"
    )
    return texts.mapInArrow(sketch_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _collapse_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return one row per id, with `representative`, `copies` and `first_row` for non-empty sets."""
    sort_key = F.slice("lowest", 1, _SORTED_TOKENS).alias("leading")
    largest_set = F.max(F.struct("size", "fingerprint", "spare", sort_key, "row"))
    sets_by_id = (
        sketches.groupBy("id").agg(largest_set.alias("set")).select("id", "set.*")
    )
    distinct_sets = (
        sets_by_id.filter(F.col("size") > 0)
        .groupBy("fingerprint")
        .agg(F.min("id"), F.count("*"), F.min("row"))
        .toDF("fingerprint", "representative", "copies", "first_row")
    )
    return join_lookup(sets_by_id, distinct_sets, ["fingerprint"], "left")


def _filter_candidate_sets(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Filter the deduplicated `sets` to those with at most `spare` unique prefix tokens.

    A token is unique to a set if it appears in no more rows than the set has copies. Counting these
    needs no join on tokens, however skewed they are. Unique tokens are also removed from `leading`,
    where they would sort a set away from similar sets.
    """
    capped_pos = F.least("place", F.lit(_SORTED_TOKENS))
    unique_counts = (
        sketches.select("row", F.posexplode("lowest").alias("place", "token"))
        .groupBy("token")
        .agg(F.min("row"), F.count("*"), F.min(capped_pos))
        .toDF("token", "first_row", "copies", "place")
        .groupBy("first_row", "copies")
        .agg(
            F.count("*").alias("n_alone"),
            F.bit_or(F.expr("shiftleft(1, place)")).alias("places"),
        )
    )
    joined = sets.join(unique_counts, ["first_row", "copies"], "left").fillna(
        0, ["n_alone", "places"]
    )
    shared_tokens = F.filter("leading", lambda _, pos: F.getbit("places", pos) == 0)
    candidates = joined.filter(F.col("n_alone") <= F.col("spare"))
    return candidates.select(
        "id", "copies", "fingerprint", shared_tokens.alias("leading")
    )


def _group_similar_sets(candidates: DataFrame, n: int) -> DataFrame:
    """Group similar sets into rows of `group_id`, size range, `weight` and the packed `group`."""

    def iter_token_sets(batches: Batches) -> Iterator[TokenSet]:
        last_id = None
        for batch in split_large_batches(batches):
            rows = batch.drop_columns("text").to_pylist()
            for row, tokens in zip(rows, shingle_sets(batch["text"], n)):
                if row["id"] != last_id and row[
                    "fingerprint"
                ] == xxhash.xxh3_128_digest(tokens):
                    last_id = row["id"]
                    yield TokenSet(row["id"], row["copies"], tokens)

    def build_groups(batches: Batches) -> Batches:
        groups = form_groups(iter_token_sets(batches))
        while chunk := list(islice(groups, _GROUPS_PER_BATCH)):
            yield pa.record_batch(
                {
                    "group_id": [group.ids[0] for group in chunk],
                    "smallest": [group.sizes.min() for group in chunk],
                    "largest": [group.sizes.max() for group in chunk],
                    "weight": [group.has.size for group in chunk],
                    "group": pa.array([group.pack() for group in chunk], GROUP_TYPE),
                }
            )

    sorted_df = candidates.orderBy("leading", "id").select(
        "id", "copies", "fingerprint", "text"
    )
    return sorted_df.mapInArrow(
        build_groups, f"{_GROUP_STATS_SCHEMA}, group {GROUP_SCHEMA}"
    )


def _select_probe_tokens(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Select each group's probes (join keys): its members' tokens found in the fewest groups."""
    matrix = groups.select("group_id", F.explode("group.tokens").alias("token"))
    freqs = (
        matrix.groupBy("token")
        .agg(F.count("*").alias("spread"))
        .filter(F.col("spread") > 1)
    )
    # Join on the token's bitwise NOT so skewed keys can be split, as in `join_lookup` but using
    # fewer bytes.
    join_key = F.bitwise_not("token").alias("flipped")
    shared = matrix.select("group_id", join_key).join(
        freqs.select("*", join_key), "flipped"
    )
    entry = F.struct("token", "spread")
    shared_by_group = shared.groupBy("group_id").agg(
        F.collect_list(entry).alias("shared")
    )

    def select_probes(batches: Batches) -> Batches:
        for batch in batches:
            probes = []
            for packed, entries in zip(batch["group"], batch["shared"]):
                group = Group.unpack(packed)
                tokens, counts = (
                    field.to_numpy() for field in entries.values.flatten()
                )
                token_freqs = np.ones(len(group.tokens), np.int64)
                token_freqs[group.tokens.searchsorted(tokens)] = counts
                probes.append(group.probes(token_freqs, threshold))
            yield batch.select(_GROUP_STATS_COLUMNS).append_column(
                "probes", pa.array(probes)
            )

    schema = f"{_GROUP_STATS_SCHEMA}, probes array<bigint>"
    return groups.join(shared_by_group, "group_id").mapInArrow(select_probes, schema)


def _find_candidate_group_pairs(probes: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of different groups with a shared probe and compatible sizes, lower weight first.

    All groups rank tokens by the same group frequency, so the rarest token shared by two similar
    sets is a probe for both, and a frequently repeated passage alone generates no candidate pairs.
    """
    probes = probes.select(*_GROUP_STATS_COLUMNS, F.explode("probes").alias("token"))
    size_filters = [
        F.col(f"{left}.largest") * threshold.denominator
        >= F.col(f"{right}.smallest") * threshold.numerator
        for left, right in ("ab", "ba")
    ]
    return (
        probes.alias("a")
        .join(probes.alias("b"), "token")
        .filter(F.struct("a.weight", "a.group_id") < F.struct("b.weight", "b.group_id"))
        .filter(size_filters[0] & size_filters[1])
        .select(
            F.col("a.group_id").alias("lighter"), F.col("b.group_id").alias("heavier")
        )
        .distinct()
    )


def _compare_groups(
    groups: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Summarize the links within each group and between the groups of each candidate pair."""

    def summarize(
        packed_left: pa.StructScalar, packed_right: pa.StructScalar
    ) -> pa.RecordBatch:
        left = Group.unpack(packed_left)
        if not packed_right.is_valid:
            src, dst = left.links_to(left, threshold)
            is_ordered = src < dst
            return summarize_links(
                left.ids, left.copies, src[is_ordered], dst[is_ordered]
            )
        right = Group.unpack(packed_right)
        src, dst = left.links_to(right, threshold)
        ids = np.append(left.ids, right.ids)
        copies = np.append(left.copies, right.copies)
        return summarize_links(ids, copies, src, dst + len(left.ids))

    def compare(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.concat_batches(
                list(map(summarize, batch["ours"], batch["theirs"]))
            )

    lookup = groups.select("group_id", "group")
    between = pairs.join(lookup.toDF("lighter", "ours"), "lighter")
    between = between.join(lookup.toDF("heavier", "theirs"), "heavier").select(
        "ours", "theirs"
    )
    within = lookup.filter(F.size("group.ids") > 1).select(F.col("group").alias("ours"))
    return between.unionByName(within, allowMissingColumns=True).mapInArrow(
        compare, SUMMARY_SCHEMA
    )


def cluster_by_jaccard(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per `doc_id` with its `n_shingles`, `component_id` and `n_links`.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least `threshold`. Each cluster is a connected component
    labeled with its smallest id. A text with fewer than `shingle_words` words has one shingle. A
    null or blank text has no shingles and no links.

    `key` must be an integer column. Rows with a null key are dropped. For duplicate keys, the row
    with the most shingles is used. Other columns are ignored. `docs` is scanned more than once, so
    it should be materialized.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        F.col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    texts = texts.filter(F.col("id").isNotNull())

    persist = make_materializer(texts)
    with temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        with materialized(_build_sketches(texts, shingle_words, ratio)) as sketches:
            members = persist(_collapse_exact_duplicates(sketches))
            candidates = persist(
                _filter_candidate_sets(sketches, members.filter("id = representative"))
            )
        groups = persist(
            _group_similar_sets(
                bloom_filter_join(texts, candidates, "id"), shingle_words
            )
        )
        pairs = _find_candidate_group_pairs(
            persist(_select_probe_tokens(groups, ratio)), ratio
        )
        summaries = persist(_compare_groups(groups, pairs, ratio))
        clusters = assign_clusters(members, summaries)
    return clusters.select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def deduplicate_by_cluster(
    docs: DataFrame, clusters: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep the row of `docs` with the smallest id in each cluster, preserving all columns.

    If several rows share that id, the longest text is kept, with ties broken by text order.
    Rows with a null id belong to no cluster and are all kept.
    """
    canonical_ids = clusters.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    canonical_col = private_name("leader")
    rank_col = private_name("place")
    longest_first = Window.partitionBy(key).orderBy(F.octet_length(text).desc(), text)
    deduplicated = (
        docs.join(
            canonical_ids.toDF(canonical_col),
            F.col(key) == F.col(canonical_col),
            "left_semi",
        )
        .withColumn(rank_col, F.row_number().over(longest_first))
        .filter(F.col(rank_col) == 1)
    )
    return deduplicated.drop(rank_col).union(docs.filter(F.col(key).isNull()))
