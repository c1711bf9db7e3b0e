import numpy as np
import pytest

from inktrail.llm import queries
from inktrail.llm.embedding_dedup import (
    find_candidate_interval_pairs,
    cluster_by_cosine,
)
from tests.helpers import collect_tuples
from tests.llm.corpus import reference_components, read_sample_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_dedup(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= threshold) & (labels[:, None] == labels), 1
    )
    components = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return sorted(
        (vec_id, *degree_and_component)
        for vec_id, degree_and_component in components.items()
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_size"), [(4, 0.99, 5), (24, 0.93, 700)]
)
def test_finds_all_similar_pairs(spark, width, threshold, block_size):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(300, width))
    assignments = np.where(rng.random(1500) < 0.35, 0, rng.integers(300, size=1500))
    noise = rng.normal(size=(1500, width)) * rng.choice([0, 0.1, 0.3], size=(1500, 1))
    vectors = centroids[assignments] + noise
    labels = rng.choice([1, 1, 1, 2], size=1500)
    embeddings_df = spark.createDataFrame(
        list(zip(range(1500), vectors.tolist(), labels.tolist())), SCHEMA
    )
    clusters_df = cluster_by_cosine(
        embeddings_df, threshold, within="label", block_size=block_size
    )
    assert sorted(collect_tuples(clusters_df)) == reference_dedup(
        vectors, labels, threshold
    )


def test_prunes_distant_interval_pairs():
    points = np.linspace(-1, 1, 4096)[:, None]
    candidate_pairs = list(
        find_candidate_interval_pairs(points, range(4096), range(4096), 0.1)
    )
    assert len(candidate_pairs) == 16 + 15


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id) for vec_id, _, _ in rows]
    rows += [(30, [1.0, 0.0], 1)] * 2 + [
        (31, [1e300, 1e299], 1),
        (32, [1e-300, 0.0], 1),
    ]
    embeddings_df = spark.createDataFrame([*rows, (None, [1.0, 0.0], 1)], SCHEMA)
    colliding_columns_df = embeddings_df.selectExpr("*", "0 id", "0 vector", "0 space")
    clusters_df = cluster_by_cosine(colliding_columns_df, 0.93, within="label")
    assert sorted(collect_tuples(clusters_df)) == [
        *singletons,
        (30, 2, 30),
        (31, 2, 30),
        (32, 2, 30),
    ]


def test_empty_input_produces_no_clusters(spark):
    assert cluster_by_cosine(spark.createDataFrame([], SCHEMA), 0.9).collect() == []


def test_sample_clusters_match_brute_force(spark, exports):
    rows = sorted(
        read_sample_rows(exports["sf0.01"], "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    expected = [
        (*row, row[0] == row[2]) for row in reference_dedup(vectors, labels, 0.93)
    ]
    assert (
        sorted(collect_tuples(queries.embedding_duplicates(spark, exports["sf0.01"])))
        == expected
    )
