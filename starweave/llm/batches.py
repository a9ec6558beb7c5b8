"""Utilities for running NumPy code on Arrow text batches, sliced to bound memory usage."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
# 64-bit golden ratio constant: an odd multiplier that mixes any input into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column,
    text: Column | str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func(texts, *extra_cols)`` as an Arrow UDF, passing null texts as empty strings."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = []
        for row_slice in iter_slices(columns[0], slice_bytes):
            results.append(func(*(column[row_slice] for column in columns)))
            release_memory()
        return pa.concat_arrays(results)

    # Mark as nondeterministic so Spark does not inline the UDF into filters and evaluate it twice.
    udf = F.arrow_udf(apply_in_slices, return_type).asNondeterministic()
    return udf(F.coalesce(text, F.lit("")), *extra_cols)


def release_memory() -> None:
    """Release unused Arrow pool memory, which a worker would otherwise hold even when idle."""
    pa.default_memory_pool().release_unused()


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object with its code. Each worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over row slices of at most ``slice_bytes``, not counting each slice's last text."""
    starts = flatten_text_bytes(texts)[1][:-1]
    split_points = np.flatnonzero(np.diff(starts // slice_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_indices(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run containing each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges with the given starts and lengths into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - step * bounds[:-1], sizes) + step * np.arange(bounds[-1])


def records(row_indices: np.ndarray, n_rows: int, **fields: Any) -> pa.Array:
    """Build a list of structs per row. ``row_indices`` gives each struct's row, in ascending order."""
    bounds = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(fields.values(), [*fields])
    )


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each full sliding window of ``width`` elements."""
    hashes = data * HASH_MULTIPLIER
    for step in doubling_steps(width):
        hashes = (
            hashes[:-step] * np.uint64(pow(int(HASH_MULTIPLIER), step, 1 << 64))
            + hashes[step:]
        )
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each full sliding window of ``width`` values."""
    for step in doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``width`` by merging it with a shifted copy."""
    window_size = 1
    while window_size < width:
        yield (step := min(window_size, width - window_size))
        window_size += step
