"""Minimizer-based text segmentation, used to co-locate identical byte windows.

A window's *anchor* (its minimizer) is the minimum hash of its shorter substrings, so identical
windows have the same anchor. Adjacent windows usually share an anchor, and a run of such windows
forms a *segment*.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starweave.llm.batches import (
    flatten_text_bytes,
    find_run_indices,
    concat_ranges,
    records,
    rolling_hashes,
    rolling_min,
)

SEGMENT_METADATA_SCHEMA = (
    "array<struct<offset: int, size: int, anchor: long, uses: int>>"
)

_WINDOWS_PER_BATCH = 1 << 19


def outline_segments(texts: pa.Array, window: int, anchor_length: int) -> pa.Array:
    """Return each text's segment metadata, matching :data:`SEGMENT_METADATA_SCHEMA`.

    ``uses`` is 2 if the anchor may occur twice within the segment, and 1 otherwise.
    """
    data, bounds = flatten_text_bytes(texts)
    chunk_results = []
    for chunk_start in range(0, len(data) + 1, _WINDOWS_PER_BATCH):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + window - 1]
        chunk_bounds = (bounds - chunk_start).clip(0, len(chunk))
        starts, *rest = _find_segments(chunk, chunk_bounds, window, anchor_length)
        chunk_results.append((chunk_start + starts, *rest))
    starts, sizes, anchors, has_duplicate = map(np.concatenate, zip(*chunk_results))
    rows = find_run_indices(starts, bounds)
    return records(
        rows,
        len(texts),
        offset=(starts - bounds[rows]).astype(np.int32),
        size=sizes.astype(np.int32),
        anchor=anchors.view(np.int64),
        uses=has_duplicate + np.int32(1),
    )


def extract_segments(
    batch: pa.RecordBatch, window: int, bucket_bytes: int
) -> pa.RecordBatch:
    """Explode rows of ``doc, text`` and sorted ``outlines`` into one row per segment.

    Adjacent segments with the same anchor are merged if they start in the same offset bucket of
    ``bucket_bytes`` bytes, which avoids duplicating their overlapping bytes.
    """
    rows = np.repeat(np.arange(len(batch)), batch["outlines"].value_lengths())
    offsets, sizes, anchors, anchor_counts = map(
        np.asarray, batch["outlines"].flatten().flatten()
    )
    ends = offsets + sizes
    extends_previous = offsets[1:] == ends[:-1] - window + 1
    for values in (rows, anchors, offsets // bucket_bytes):
        extends_previous &= values[1:] == values[:-1]
    run_starts = np.flatnonzero(np.append(True, ~extends_previous))
    rows = rows[run_starts]
    offsets = offsets[run_starts]
    ends = np.maximum.reduceat(ends, run_starts)

    texts = batch["text"].to_pylist()
    spans = np.column_stack([rows, offsets, ends]).tolist()
    return pa.record_batch(
        {
            "doc": batch["doc"].take(rows),
            "start": offsets,
            "anchor": anchors[run_starts],
            "uses": np.add.reduceat(anchor_counts, run_starts, dtype=np.int32),
            "text": pa.array(
                [texts[row][start:end] for row, start, end in spans], pa.binary()
            ),
        }
    )


def _find_segments(
    data: np.ndarray, bounds: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return segment starts, sizes and anchors, and whether each may contain its anchor twice."""
    hashes_per_window = window - anchor_length + 1
    hashes = rolling_hashes(data, anchor_length)
    anchors = rolling_min(hashes, hashes_per_window)
    past_last_window = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    run_bounds = np.unique(np.concatenate([anchor_changes, bounds, past_last_window]))
    is_within_text = (
        run_bounds[:-1] < past_last_window[find_run_indices(run_bounds[:-1], bounds)]
    )
    run_starts = run_bounds[:-1][is_within_text]
    run_ends = run_bounds[1:][is_within_text]

    # Split long runs, since periodic text can keep the same anchor indefinitely.
    n_segments = -((run_starts - run_ends) // hashes_per_window)
    starts = concat_ranges(run_starts, n_segments, hashes_per_window)
    n_windows = np.minimum(np.repeat(run_ends, n_segments) - starts, hashes_per_window)
    duplicates = _find_duplicate_anchors(hashes, anchors, hashes_per_window)
    has_duplicate = np.searchsorted(duplicates, starts) < np.searchsorted(
        duplicates, starts + n_windows + hashes_per_window
    )
    return starts, n_windows + window - 1, anchors[starts], has_duplicate


def _find_duplicate_anchors(
    hashes: np.ndarray, anchors: np.ndarray, hashes_per_window: int
) -> np.ndarray:
    """Return the positions of anchor substrings whose hash equals the next anchor substring's."""
    if not len(anchors):
        return np.zeros(0, np.int64)
    max_covering_anchor = ~rolling_min(
        ~np.pad(anchors, hashes_per_window - 1), hashes_per_window
    )
    anchor_positions = np.flatnonzero(hashes == max_covering_anchor)
    return anchor_positions[:-1][np.diff(hashes[anchor_positions]) == 0]
