"""Helpers for passing text to NumPy in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use about 20 times as much memory as the input text.
BYTES_PER_PIECE = 3 * 2**20


def sanitize_text(name: str) -> Column:
    """Make a text column safe for Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def _slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Return row slices of about `BYTES_PER_PIECE` bytes, not counting each slice's first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // BYTES_PER_PIECE)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def split_large_batches(batches: Batches, text: str = "text") -> Batches:
    """Split batches so that the `text` column of each is small enough to process at once."""
    for batch in batches:
        for chunk in _slice_by_bytes(batch[text]):
            yield batch[chunk]


def apply_text_udf(
    text: str, batch_fn: Callable[[pa.Array], Sequence[np.ndarray]], schema: str
) -> Column:
    """Compute a struct of `schema` for each whole text. Other columns never leave the JVM.

    `batch_fn` maps a batch of texts to one array per field.
    """
    field_names = StructType.fromDDL(schema).names

    @F.arrow_udf(schema)
    def compute_fields(texts: pa.Array) -> pa.Array:
        results = [batch_fn(texts[chunk]) for chunk in _slice_by_bytes(texts)]
        return pa.StructArray.from_arrays(
            [np.concatenate(arrays) for arrays in zip(*results)], field_names
        )

    return compute_fields(sanitize_text(text))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting flat `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
