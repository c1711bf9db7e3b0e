import random
import zlib
from collections import defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inktrail.llm import queries
from inktrail.llm.sharding import (
    assign_hilbert_shards,
    shard_bounds,
    with_hilbert_index,
    write_shards,
)
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpus import read_sample_rows


def assert_balanced_contiguous_shards(rows: list[dict], n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) - min(shard_sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(
        prev["curve_index"] <= curr["curve_index"] for prev, curr in pairwise(rows)
    )


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 1)])
def test_hilbert_curve_covers_grid_in_unit_steps(spark, n_axes, bits):
    grid_df = spark.createDataFrame(list(product(range(2**bits), repeat=n_axes)))
    indexed_df = with_hilbert_index(
        grid_df, [F.col(name) for name in grid_df.columns], bits, "index"
    )
    cells = collect_tuples(indexed_df.orderBy("index"))
    assert [cell[-1] for cell in cells] == list(range(2 ** (bits * n_axes)))
    for prev, curr in pairwise(cells):
        assert sum(abs(a - b) for a, b in zip(prev[:-1], curr[:-1])) == 1


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, f"site{rng.randrange(100):02}", rng.expovariate(1)) for n in range(6400)
    ]
    docs_df = spark.createDataFrame(rows, ["doc_id", "site", "x"])
    sharded_df = assign_hilbert_shards(docs_df, ["site", "x"], 64)
    assert_balanced_contiguous_shards(collect_dicts(sharded_df), 64)
    bounds = collect_dicts(shard_bounds(sharded_df, ["site", "x"]))
    for column, value in [("site", "site31"), ("x", 0.05), ("x", 3.0)]:
        assert (
            sum(
                shard[column]["low"] <= value <= shard[column]["high"]
                for shard in bounds
            )
            <= 16
        )

    write_shards(sharded_df, str(tmp_path / "shards"))
    (shard_file,) = (tmp_path / "shards" / "shard=7").glob("*.parquet")
    assert pq.read_table(shard_file)["slot"].to_pylist() == list(range(100))


def test_handles_skew_edge_cases_and_column_collisions(spark):
    rows = [(n // 2, "hot", 5) for n in range(200)]
    rows += [(None, None, None), (7, "", 2**62), (8, "é", None)]
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, n long")
    colliding_df = docs_df.selectExpr("*", "'x' shard", "'x' slot", "1 `a.b`")
    sharded_df = assign_hilbert_shards(colliding_df, ["source", "n"], 7)
    assert_balanced_contiguous_shards(collect_dicts(sharded_df), 7)
    assert sorted(collect_tuples(sharded_df, *docs_df.columns), key=repr) == sorted(
        rows, key=repr
    )


def test_handles_constant_dimensions(spark):
    docs_df = spark.range(10).selectExpr(
        "id doc_id", "'a' source", "string(NULL) lang", "7 n"
    )
    assert_balanced_contiguous_shards(
        collect_dicts(assign_hilbert_shards(docs_df, ["source", "lang", "n"], 3)), 3
    )


def test_fewer_rows_than_shards(spark):
    docs_df = spark.createDataFrame([(1, "a"), (2, "b")], ["doc_id", "source"])
    assert_balanced_contiguous_shards(
        collect_dicts(assign_hilbert_shards(docs_df, ["source"], 5)), 5
    )
    assert assign_hilbert_shards(docs_df.limit(0), ["source"], 5).collect() == []


def test_sample_sharding_is_complete_and_deterministic(spark, exports):
    rows = collect_dicts(
        queries.document_shards(spark, exports["sf0.01"]).orderBy("doc_id")
    )
    assert_balanced_contiguous_shards(rows, 40)
    expected = {
        (doc["doc_id"], len(content) + 16, zlib.crc32(content))
        for doc in read_sample_rows(exports["sf0.01"], "documents")
        for content in [doc["text"].encode()]
    }
    assert {(row["doc_id"], row["size"], row["text_crc32"]) for row in rows} == expected
    assert (
        collect_dicts(
            queries.document_shards(spark, exports["sf0.01"]).orderBy("doc_id")
        )
        == rows
    )
