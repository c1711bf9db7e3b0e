"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def random_words(
    rng: random.Random, n_words: int, vocabulary_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary_size)}" for _ in range(n_words)]


def make_texts_df(
    spark: SparkSession, texts: Iterable[str | None], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of texts with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), f"{id_col} long, text string")


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def reference_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple]:
    """Map each node ID to its degree and the minimum ID in its connected component."""
    neighbours = {node_id: set() for node_id in node_ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node_id := stack.pop()) not in component_ids:
                component_ids[node_id] = root
                stack.extend(neighbours[node_id])
    return {
        node_id: (len(neighbours[node_id]), component_ids[node_id])
        for node_id in neighbours
    }
