"""Detect near-duplicate vectors using the epsilon grid order join (Boehm et al., 2001).

Unit vectors with cosine similarity of at least t are within epsilon = sqrt(2 - 2t) of each other,
and projection never increases that distance. Vectors are sorted by cell in an epsilon-width grid
over the leading principal axes. Intervals of this sequence are joined recursively: pairs whose
bounding boxes are more than epsilon apart are pruned, and the rest are split. Spark runs the
recursion down to task-sized blocks, and each task continues it. There are no false negatives.

Pruning depends on the data. Unless a few axes explain much of the variance, the cost approaches
quadratic in the number of vectors per label, although it stays spread over tasks of bounded size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.llm.batches import Batches, to_list_array, lengths_to_offsets
from inktrail.llm.links import SUMMARY_SCHEMA, assign_clusters, summarize_links
from inktrail.llm.ranking import with_rank
from inktrail.operators.keyed import join_lookup
from inktrail.sources.scratch import materialize, make_materializer

# Spark splits each interval into FAN_OUT parts; tasks bisect it down to at most LEAF_SIZE vectors.
FAN_OUT = 16
LEAF_SIZE = 256

# PCA uses at most this many leading dimensions, which bounds the size of the covariance matrix.
MAX_WIDTH = 2048

# Prevents rounding error in the projection from pruning a pair exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9


def _normalize_vectors(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to `n_dims` dimensions."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy().astype(float)
    starts = lengths_to_offsets(lengths)[:-1]
    values /= np.maximum.reduceat(np.abs(values), starts).repeat(lengths)
    values /= np.sqrt(np.add.reduceat(values**2, starts)).repeat(lengths)
    matrix = np.zeros((len(vectors), n_dims))
    in_bounds = np.arange(len(values)) - starts.repeat(lengths) < n_dims
    matrix[np.arange(n_dims) < lengths[:, None]] = values[in_bounds]
    return matrix


def _principal_axes(vectors: DataFrame, n_dims: int, n_axes: int) -> np.ndarray:
    """Return the top `n_axes` principal axes of the normalized vectors as orthonormal columns."""

    def compute_moments(batches: Batches) -> Batches:
        moments = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            matrix = np.column_stack(
                [_normalize_vectors(batch["vector"], n_dims), np.ones(len(batch))]
            )
            moments += matrix.T @ matrix
        indices = np.flatnonzero(moments)
        yield pa.record_batch({"cell": indices, "moment": moments.ravel()[indices]})

    partial_moments = vectors.select("vector").mapInArrow(
        compute_moments, "cell bigint, moment double"
    )
    totals = (
        partial_moments.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    )
    moments = np.zeros((n_dims + 1, n_dims + 1))
    moments.flat[totals["cell"].to_numpy()] = totals["moment"].to_numpy()
    sums = moments[-1, :-1]
    n_vectors = max(moments[-1, -1], 1)
    return np.linalg.eigh(moments[:-1, :-1] - np.outer(sums, sums) / n_vectors)[1][
        :, ::-1
    ][:, :n_axes]


def _with_grid_order(vectors: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """Add each vector's projected `point` and its `position` in the grid order of its space."""

    @F.arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        points = _normalize_vectors(batch, len(axes)) @ axes
        return to_list_array(points.ravel(), np.full(len(points), points.shape[1]))

    cells = F.transform("point", lambda value: F.floor(value / epsilon))
    projected = vectors.withColumn("point", project("vector")).withColumn(
        "cells", cells
    )
    return with_rank(projected, ["space", "cells", "id"], "position").drop("cells")


def _bounding_box_aggs(low_col: str, high_col: str, n_axes: int) -> list[Column]:
    """Return aggregate expressions for the minimum bounding box of a group of boxes."""
    return [
        F.array(*[F.min(F.col(low_col)[axis]) for axis in range(n_axes)]).alias("low"),
        F.array(*[F.max(F.col(high_col)[axis]) for axis in range(n_axes)]).alias(
            "high"
        ),
    ]


def _find_candidate_block_pairs(
    boxes: DataFrame, n_blocks: int, n_axes: int, epsilon: float
) -> DataFrame:
    """Find block pairs (`first` <= `second`) in each space whose bounding boxes are within epsilon.

    Each space starts as one interval paired with itself. Each level expands the remaining pairs
    into pairs of subintervals, so distant intervals are pruned with a single comparison.
    """
    gaps = [
        F.greatest(
            F.col("first_low")[axis] - F.col("second_high")[axis],
            F.col("second_low")[axis] - F.col("first_high")[axis],
            F.lit(0.0),
        )
        for axis in range(n_axes)
    ]
    within_epsilon = sum(gap * gap for gap in gaps) <= epsilon**2

    blocks_per_interval = FAN_OUT
    while blocks_per_interval < n_blocks:
        blocks_per_interval *= FAN_OUT
    pairs = boxes.select(
        "space", F.lit(0).alias("first"), F.lit(0).alias("second")
    ).distinct()
    while (blocks_per_interval := blocks_per_interval // FAN_OUT) >= 1:
        interval = F.expr(f"block div {blocks_per_interval}").alias("part")
        interval_boxes = boxes.groupBy("space", interval).agg(
            *_bounding_box_aggs("low", "high", n_axes)
        )
        for side in ("first", "second"):
            children = interval_boxes.select(F.expr(f"part div {FAN_OUT}"), "*")
            children = children.toDF(
                side, "space", "part", f"{side}_low", f"{side}_high"
            )
            pairs = (
                pairs.join(children, ["space", side])
                .drop(side)
                .withColumnRenamed("part", side)
            )
        pairs = pairs.filter((F.col("first") <= F.col("second")) & within_epsilon)
        pairs = pairs.select("space", "first", "second")
    return pairs


def find_candidate_interval_pairs(
    points: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Yield leaf interval pairs that may contain a link. The inputs must be equal or disjoint."""
    left_points, right_points = (
        points[interval.start : interval.stop] for interval in (left, right)
    )
    gaps = np.maximum(
        left_points.min(0) - right_points.max(0),
        right_points.min(0) - left_points.max(0),
    ).clip(0)
    if gaps @ gaps > epsilon**2:
        return
    if max(len(left), len(right)) <= LEAF_SIZE:
        yield left, right
        return

    def bisect(interval: range) -> list[range]:
        return (
            [interval[: len(interval) // 2], interval[len(interval) // 2 :]]
            if len(interval) > LEAF_SIZE
            else [interval]
        )

    for left_part in bisect(left):
        for right_part in bisect(right):
            if left_part.start <= right_part.start:
                yield from find_candidate_interval_pairs(
                    points, left_part, right_part, epsilon
                )


def _join_blocks(
    blocks: list[pa.Array], threshold: float, epsilon: float
) -> pa.RecordBatch:
    """Run a similarity join within one block or between two, and summarize the resulting links."""
    ids, copy_counts, vectors, points = pa.concat_arrays(blocks).flatten()
    points = points.flatten().to_numpy().reshape(len(ids), -1)
    unit_vectors = _normalize_vectors(vectors, len(vectors[0]))
    intervals = range(len(blocks[0])), range(len(ids) - len(blocks[-1]), len(ids))
    links = [np.empty((0, 2), np.int32)]
    for left, right in find_candidate_interval_pairs(points, *intervals, epsilon):
        similarities = (
            unit_vectors[left.start : left.stop]
            @ unit_vectors[right.start : right.stop].T
        )
        matches = np.argwhere(similarities >= threshold) + [left.start, right.start]
        links.append(matches[matches[:, 0] < matches[:, 1]].astype(np.int32))
    return summarize_links(
        ids.to_numpy(), copy_counts.to_numpy(), *np.concatenate(links).T
    )


def cluster_by_cosine(
    embeddings: DataFrame,
    threshold: float,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    n_axes: int = 8,
    block_size: int = 1024,
) -> DataFrame:
    """Cluster similar vectors, returning one row per `vec_id` with `n_links` and `component_id`.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`, they
    have the same dimension, and they share a non-null value in the `within` column, if given. Each
    connected component is identified by its smallest id. Vectors that are null, empty or zero, or
    contain a null or non-finite element, have no links.

    `key` must be an integer column, and rows with a null key are dropped. Duplicate keys are
    resolved by keeping the greatest row by label and vector. Other columns are ignored.
    """
    epsilon = float(np.sqrt(2 - 2 * threshold + _FLOAT_TOLERANCE))
    label = F.col(within) if within else F.lit(0)
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    space = F.struct(label.alias("label"), F.size(vector).alias("length")).alias(
        "space"
    )
    items_by_id = (
        embeddings.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("long").alias("id"))
        .agg(
            F.max(
                F.when(is_valid, F.struct(space, F.col(vector).alias("vector")))
            ).alias("item")
        )
    )
    materializer = make_materializer(embeddings)
    distinct_items = materializer(
        items_by_id.filter(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.min("id").alias("representative"), F.count("*").alias("copies"))
    )
    members = items_by_id.join(distinct_items, "item", "left").drop("item")

    vectors = distinct_items.select(
        F.col("representative").alias("id"), "copies", "item.*"
    )
    n_vectors, max_dims = vectors.agg(F.count("*"), F.max("space.length")).first()
    axes = _principal_axes(vectors, min(max_dims or 1, MAX_WIDTH), n_axes)
    ordered = _with_grid_order(vectors, axes, epsilon)
    content = F.sort_array(
        F.collect_list(F.struct("position", "id", "copies", "vector", "point"))
    )
    blocks = materializer(
        ordered.groupBy(
            "space", F.expr(f"position div {block_size}").alias("block")
        ).agg(
            *_bounding_box_aggs("point", "point", axes.shape[1]),
            F.transform(content, lambda entry: entry.dropFields("position")).alias(
                "content"
            ),
        )
    )

    def join_pairs(batches: Batches) -> Batches:
        for batch in batches:
            for pair in zip(batch["ours"], batch["theirs"]):
                sides = [side.values for side in pair if side.is_valid]
                yield _join_blocks(sides, threshold, epsilon)

    block_contents = blocks.select("space", "block", "content")
    summaries = (
        _find_candidate_block_pairs(
            blocks.drop("content"), n_vectors // block_size + 1, axes.shape[1], epsilon
        )
        .join(block_contents.toDF("space", "first", "ours"), ["space", "first"])
        .join(block_contents.toDF("space", "second", "theirs"), ["space", "second"])
        .select(
            "ours",
            F.when(F.col("first") != F.col("second"), F.col("theirs")).alias("theirs"),
        )
        .mapInArrow(join_pairs, SUMMARY_SCHEMA)
    )
    clusters = assign_clusters(members, materialize(summaries))
    return clusters.select(F.col("id").alias("vec_id"), "n_links", "component_id")
