"""Helpers that regroup Arrow batches to limit per-task memory usage."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20


def _find_run_boundaries(values: np.ndarray) -> list[int]:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    return (
        [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        if len(values)
        else []
    )


def slice_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices with roughly `SLICE_BYTES` of `text` each, preserving row order. One long text may exceed this."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in pairwise(
            _find_run_boundaries(np.cumsum(lengths) // SLICE_BYTES)
        ):
            yield batch.slice(start, stop - start)


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with the same integer `key`. Faster than a grouped UDF for many tiny groups."""
    buffer, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, stop in pairwise(_find_run_boundaries(keys)):
            if buffer and keys[start] != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, stop - start))
            current_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
