import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from inktrail.event_types import SHARE
from inktrail.operators import chains, communities, graph, similarity
from inktrail.plans import sharing
from inktrail.schemas import DOCUMENTS, EVENTS
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    read_exported_rows,
    make_facts_df,
    make_df,
    collect_tuples,
)


def shares(spark, edges, document="d"):
    rows = [
        {
            "event_type": SHARE,
            "user_id": a,
            "shared_with_user_id": b,
            "document_id": document,
        }
        for a, b in edges
    ]
    return make_facts_df(spark, rows)


def read_exported_edges(data_dir):
    share_events = [
        row
        for row in read_exported_rows(data_dir, EVENTS)
        if row["event_type"] == SHARE
    ]
    pairs = [(row["user_id"], row["shared_with_user_id"]) for row in share_events]
    return [(a, b) for a, b in pairs if a and b and a != b]


def reference_pagerank(edges):
    users = {user for edge in edges for user in edge}
    out_degree = Counter(a for a, _ in edges)
    in_degree = Counter(b for _, b in edges)
    scores = {user: 1 / len(users) for user in users}
    for _ in range(20):
        dangling_mass = sum(scores[user] for user in users if not out_degree[user])
        next_scores = {
            user: (0.15 + 0.85 * dangling_mass) / len(users) for user in users
        }
        for a, b in edges:
            next_scores[b] += 0.85 * scores[a] / out_degree[a]
        scores = next_scores
    return [
        {"user_id": user, "score": scores[user], "n_senders": in_degree[user]}
        for user in users
    ]


def test_influence_matches_reference_pagerank(spark, data_dir):
    expected = reference_pagerank(set(read_exported_edges(data_dir)))
    assert_same_rows(sharing.sharing_influence(spark, data_dir), expected)


def test_influence_without_dangling_nodes(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")]
    assert_same_rows(
        graph.sharing_influence(shares(spark, edges)), reference_pagerank(edges)
    )


def test_long_chain_forms_one_connected_component(spark):
    chain = [f"p{n:03}" for n in range(400)]
    random.Random(1).shuffle(chain)
    edges = [*pairwise(chain), ("y", "x"), ("alone", "alone"), ("x", ""), (None, "y")]
    expected = [(user, "p000", 400) for user in sorted(chain)] + [
        ("x", "x", 2),
        ("y", "x", 2),
    ]
    assert (
        sorted(collect_tuples(graph.sharing_components(shares(spark, edges))))
        == expected
    )


def test_share_chain_uses_shortest_path_per_document(spark):
    edges = [
        ("own", "b"),
        ("own", "a"),
        ("b", "c"),
        ("a", "c"),
        ("c", "own"),
        ("x", "y"),
    ]
    events_df = shares(spark, edges).union(
        shares(spark, [("c", "z")], document="other")
    )
    documents_df = make_df(
        spark, DOCUMENTS, [{"document_id": "d", "owner_user_id": "own"}]
    )
    assert sorted(
        collect_tuples(chains.share_chain_depth(events_df, documents_df))
    ) == [
        ("d", "a", 1, "own"),
        ("d", "b", 1, "own"),
        ("d", "c", 2, "a"),
    ]


def test_share_chain_has_no_depth_limit(spark):
    edges = list(pairwise(f"p{n}" for n in range(3000)))
    documents_df = make_df(
        spark, DOCUMENTS, [{"document_id": "d", "owner_user_id": "p0"}]
    )
    result_df = chains.share_chain_depth(shares(spark, edges), documents_df).orderBy(
        "hops"
    )
    assert collect_tuples(result_df) == [
        ("d", b, hops, a) for hops, (a, b) in enumerate(edges, start=1)
    ]


def test_share_chains_match_breadth_first_search_on_random_graphs(spark):
    rng = random.Random(5)
    rows, expected = [], []
    for document in map(str, range(40)):
        edges = {
            tuple(f"p{rng.randrange(25)}" for _ in "ab")
            for _ in range(rng.randrange(20, 50))
        }
        rows += [
            {
                "event_type": SHARE,
                "user_id": a,
                "shared_with_user_id": b,
                "document_id": document,
            }
            for a, b in edges
        ]
        hops = {"p0": 0}
        for depth in range(25):
            for a, b in sorted(edges):
                if hops.get(a) == depth and b not in hops:
                    hops[b] = depth + 1
                    expected.append((document, b, depth + 1, a))
    owners = [{"document_id": str(n), "owner_user_id": "p0"} for n in range(40)]
    result_df = chains.share_chain_depth(
        make_facts_df(spark, rows), make_df(spark, DOCUMENTS, owners)
    )
    assert sorted(collect_tuples(result_df)) == sorted(expected)


@pytest.mark.parametrize("n_pairs", [150, 2000])
def test_detects_communities_of_varying_size_and_weight_among_isolated_pairs(
    spark, n_pairs
):
    team_specs = [(40, 1), (120, 1), (12, 30), (4, 1), (4, 200), *[(2, 1)] * n_pairs]
    teams = [
        [f"p{team}-{n:03}" for n in range(size)]
        for team, (size, _) in enumerate(team_specs)
    ]
    edges = [
        pair
        for team, (_, n) in zip(teams, team_specs)
        for pair in [*combinations(team, 2)] * n
    ]
    edges += [(team_a[0], team_b[1]) for team_a, team_b in pairwise(teams[:4])]
    actual = collect_tuples(
        communities.sharing_communities(shares(spark, edges)), "user_id", "community_id"
    )
    assert dict(actual) == {user: team[0] for team in teams for user in team}


def test_detects_planted_communities_despite_service_account_hub(spark):
    rng = random.Random(2)
    users = [f"p{n:03}" for n in range(120)]
    rng.shuffle(users)
    teams = [users[start::12] for start in range(12)]
    edges = [
        pair for team in teams for pair in combinations(team, 2) if rng.random() < 0.7
    ]
    edges += [("bot", user) for user in users] + [
        tuple(rng.sample(users, 2)) for _ in teams
    ]

    actual = collect_dicts(communities.sharing_communities(shares(spark, edges)))
    community_by_user = {row["user_id"]: row["community_id"] for row in actual}
    labels_per_team = [{community_by_user[user] for user in team} for team in teams]
    assert all(len(labels) == 1 for labels in labels_per_team)
    assert len(set.union(*labels_per_team)) == len(teams)


def test_small_communities_are_not_merged_in_large_graph(spark):
    teams = [[f"p{team}-{n}" for n in range(6)] for team in range(1500)]
    edges = [pair for team in teams for pair in combinations(team, 2)] * 3
    edges += [(team_a[0], team_b[1]) for team_a, team_b in pairwise(teams)]
    actual = collect_tuples(
        communities.sharing_communities(shares(spark, edges)), "user_id", "community_id"
    )
    assert dict(actual) == {user: team[0] for team in teams for user in team}


def test_community_ids_and_metrics_match_membership(spark, exports, data_dir):
    actual = collect_dicts(sharing.sharing_communities(spark, data_dir))
    community_by_user = {row["user_id"]: row["community_id"] for row in actual}
    edges = [
        edge for a, b in read_exported_edges(data_dir) for edge in ((a, b), (b, a))
    ]
    degree = Counter(a for a, _ in edges)
    internal_degree = Counter(
        a for a, b in edges if community_by_user[a] == community_by_user[b]
    )

    assert sorted(row["user_id"] for row in actual) == sorted(degree)
    for row in actual:
        members = [
            user for user in degree if community_by_user[user] == row["community_id"]
        ]
        assert (row["community_id"], row["community_size"]) == (
            min(members),
            len(members),
        )
        assert row["inside_share"] == pytest.approx(
            internal_degree[row["user_id"]] / degree[row["user_id"]]
        )

    if data_dir == exports["sf0.01"]:
        volumes = Counter(community_by_user[a] for a, _ in edges)
        null_model_fraction = sum(
            (volume / len(edges)) ** 2 for volume in volumes.values()
        )
        assert internal_degree.total() / len(edges) - null_model_fraction > 0.7


def test_only_similar_audiences_become_candidate_pairs_within_one_team(spark):
    rng = random.Random(4)
    audiences = {
        frozenset(rng.sample(range(40), rng.choice([5, 6]))) for _ in range(10_000)
    }
    n_similar = sum(
        users - {user} in audiences for users in audiences for user in users
    )
    rows = [
        (n, len(users), str(user))
        for n, users in enumerate(audiences)
        for user in users
    ]
    members_df = spark.createDataFrame(rows, ["audience", "size", "user_id"])
    assert (
        similarity.find_candidate_pairs(members_df, Fraction(4, 5)).count()
        == n_similar
        > 100
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_finds_all_similar_pairs_among_overlapping_audiences(spark, threshold):
    rng = random.Random(3)
    base_audiences = [
        set(rng.sample(range(150), size)) for size in (2, 3, 4, 5, 8, 9, 20, 90)
    ]
    audiences = {
        f"d{n}": rng.choice(base_audiences)
        ^ set(rng.sample(range(150), rng.choice([0, 1, 1, 2, 9])))
        | {-1}
        for n in range(300)
    }
    rows = [
        {"document_id": document, "user_id": str(user)}
        for document, users in audiences.items()
        for user in [*users, -1]
    ]
    expected = [
        (a, b, len(users_a & users_b), len(users_a & users_b) / len(users_a | users_b))
        for (a, users_a), (b, users_b) in combinations(sorted(audiences.items()), 2)
        if min(len(users_a), len(users_b)) >= 3
        and len(users_a & users_b) / len(users_a | users_b) >= threshold
    ]
    result_df = similarity.similar_audience_documents(
        make_facts_df(spark, rows), threshold
    )
    assert sorted(collect_tuples(result_df)) == expected
