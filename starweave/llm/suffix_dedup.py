"""Exact substring deduplication: remove all occurrences of long repeats using suffix sorting.

A *window* is ``min_length`` consecutive bytes of a document. It is a duplicate if and only if its
suffix shares a prefix of that length with an adjacent suffix in sorted order. A single
Burrows-Wheeler transform (BWT) of the corpus would need one round per symbol of the longest
document, so the windows are first partitioned into small blocks:

1. Documents are split into segments by :mod:`~starweave.llm.anchors`. A segment with a unique
   anchor cannot contain duplicates, so its bytes are never shuffled.
2. The remaining segments are partitioned into blocks by anchor. At most two copies of each
   distinct segment are kept, since two are enough to detect a duplicate.
3. The segments of a hot anchor are split again using longer anchors, and finally whole windows.
   Block size stays independent of corpus size, and equal windows still land in the same block.
4. Each block's BWT and longest common prefixes are built one column of symbols at a time. A pass
   reads the blocks sequentially from shared storage, adds several columns, and writes them back.

Each symbol spans several bytes, which reduces the number of rounds by that factor. To still have a
suffix at every byte, a segment is read once from each offset within its first symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.anchors import (
    SEGMENT_METADATA_SCHEMA,
    extract_segments,
    outline_segments,
)
from starweave.llm.batches import (
    sizes_to_bounds,
    find_run_indices,
    apply_text_udf,
    concat_ranges,
    iter_slices,
)
from starweave.llm.bwt import BwtBuilder, rank_byte_ngrams
from starweave.llm.corpus import doc_key, selective_join, store, join_annotations
from starweave.llm.spans import remove_spans
from starweave.operators.skew import lookup
from starweave.sources.scratch import drop_materialized, frees_intermediates

_SLICE_BYTES = 1 << 17
_JOINED_BYTES = 1 << 10
_BLOCKS_PER_TASK = 128
# Anchors used at most _RARE_USES times are grouped by the 2 ** 13-byte region they first occur in.
_RARE_USES, _STRETCH_BITS = 8, 13
_COPIES_SQL = "array_repeat(text, int(least(copies, 2)))"


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. These affect performance only, not results.

    Args:
        block_bytes: target block size, ideally small enough to fit in the CPU cache.
        crowd: maximum number of distinct segments that one anchor may add to a block.
        symbol_bytes: maximum symbol width. The width used is the largest divisor of
            ``min_length`` within this limit.
        columns_per_pass: number of rounds between materializations of the blocks.
    """

    block_bytes: int = 1 << 16
    crowd: int = 500
    symbol_bytes: int = 32
    columns_per_pass: int = 32


@frees_intermediates
def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, layout: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Add ``removed`` (maximal duplicate UTF-8 byte ranges) and ``kept`` (the remaining bytes).

    A byte is removed if it lies in a window of ``min_length`` bytes that also occurs elsewhere, in
    the same or another document. All occurrences are removed, and duplicate rows count as copies
    of each other. Null and short texts are unchanged. A range boundary may fall inside a
    multi-byte character, so ``kept`` is binary.
    """
    duplicates = repeated_bytes(docs, min_length, layout)
    doc_spans = store(
        duplicates.groupBy("doc").agg(
            F.collect_set(F.struct("start", "end")).alias("all")
        )
    )
    return remove_spans(
        join_annotations(docs, doc_spans, "removed"), "removed", "kept", in_bytes=True
    )


@frees_intermediates
def repeated_bytes(
    docs: DataFrame, min_length: int = 200, layout: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Return ``doc, start, end``: overlapping byte ranges that cover all duplicate windows."""
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    levels, distinct = _split_hot_anchors(
        _find_candidate_segments(docs, min_length), min_length, layout.crowd
    )
    duplicate_ranges = store(_find_duplicate_ranges(distinct, min_length, layout))
    for segments in reversed(levels[1:]):
        # Ranges that start less than a window apart overlap, so they can be merged.
        grouped = _to_source_ranges(segments, duplicate_ranges).groupBy(
            "doc", F.expr(f"start DIV {min_length}")
        )
        merged = grouped.agg(F.min("start").alias("first"), F.max("end").alias("last"))
        duplicate_ranges = store(
            duplicate_ranges.union(merged.select("doc", "first", "last"))
        )
    return _to_source_ranges(levels[0], duplicate_ranges)


def _to_source_ranges(segments: DataFrame, duplicate_ranges: DataFrame) -> DataFrame:
    """Convert segment-relative duplicate ranges to offsets in the segments' source documents."""
    matched = lookup(
        segments.select("doc", "start", "digest"), {"digest": duplicate_ranges}
    )
    return matched.selectExpr("doc", "start + first AS start", "start + last AS end")


def _anchor_lengths(window: int) -> tuple[int, ...]:
    return window - window // 2, window - window // 12, window


def _segment_metadata(window: int, anchor_length: int) -> Column:
    compute_metadata = partial(
        outline_segments, window=window, anchor_length=anchor_length
    )
    return apply_text_udf(
        compute_metadata, SEGMENT_METADATA_SCHEMA, slice_bytes=_SLICE_BYTES
    ).alias("outlines")


@frees_intermediates
def _find_candidate_segments(docs: DataFrame, window: int) -> DataFrame:
    """Materialize the segments whose anchor occurs more than once.

    A rare anchor is re-keyed by the corpus region where it first occurs. Equal windows still get
    the same key, and a passage shared by only a few documents is not fragmented.
    """
    doc_metadata = store(
        docs.select(doc_key(), _segment_metadata(window, _anchor_lengths(window)[0]))
    )
    segments = doc_metadata.select("doc", F.inline("outlines"))
    region_key = F.xxhash64("doc").bitwiseXOR(F.shiftright("offset", _STRETCH_BITS))
    anchor_stats = segments.groupBy("anchor").agg(
        F.expr("sum(uses) n"), F.min(region_key).alias("first")
    )
    anchor_keys = anchor_stats.filter("n > 1").selectExpr(
        "anchor", f"if(n > {_RARE_USES}, anchor, first) name"
    )
    rekeyed = F.expr(
        "sort_array(collect_set(struct(offset, size, name AS anchor, uses))) outlines"
    )
    candidates = store(
        selective_join(segments, store(anchor_keys), "anchor")
        .groupBy("doc")
        .agg(rekeyed)
    )
    drop_materialized(doc_metadata)
    texts = docs.select(doc_key(), "text")
    return store(
        _explode_segments(
            selective_join(texts, candidates, "doc", like=candidates),
            window,
            _JOINED_BYTES,
        )
    )


def _explode_segments(
    annotated_docs: DataFrame, window: int, merge_bytes: int = 1
) -> DataFrame:
    """Return ``doc, start, anchor, uses, text, digest`` for the segments listed in ``outlines``."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                extract_segments(batch[rows], window, merge_bytes)
                for rows in iter_slices(batch["text"])
            )

    doc_type = annotated_docs.schema["doc"].dataType.simpleString()
    return (
        annotated_docs.select("doc", F.col("text").cast("binary"), "outlines")
        .mapInArrow(
            extract_batches,
            f"doc {doc_type}, start int, anchor long, uses int, text binary",
        )
        .withColumn("digest", _digest("text"))
    )


def _digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 224))


def _split_hot_anchors(
    segments: DataFrame, window: int, max_segments: int
) -> tuple[list[DataFrame], DataFrame]:
    """Re-split the segments of anchors that have more than ``max_segments`` distinct segments.

    Returns the segments at each level, and ``anchor, text, copies`` for the distinct segments that
    need no further splitting. The documents of each later level are the hot-anchor segments of the
    previous level, keyed by digest.
    """
    levels = [segments]
    final_parts = []
    total_uses = F.sum("uses").alias("uses")
    for next_length in (*_anchor_lengths(window)[1:], None):
        distinct = store(
            segments.groupBy("anchor", "text").agg(
                F.count("*").alias("copies"), total_uses
            )
        )
        is_hot = (F.count("*") > max_segments) & F.lit(next_length is not None)
        anchor_stats = distinct.groupBy("anchor").agg(
            total_uses, is_hot.alias("crowded")
        )
        excluded_anchors = store(
            anchor_stats.filter("crowded OR uses = 1").select("anchor", "crowded")
        )
        final_parts.append(lookup(distinct, {"anchor": excluded_anchors}, "left_anti"))
        hot_anchors = excluded_anchors.filter("crowded")
        if hot_anchors.isEmpty():
            break
        hot_segments = lookup(distinct, {"anchor": store(hot_anchors)}, "left_semi")
        hot_segments = hot_segments.select(
            _digest("text").alias("doc"), F.expr(f"explode({_COPIES_SQL}) AS text")
        )
        annotated_docs = store(
            hot_segments.select("doc", "text", _segment_metadata(window, next_length))
        )
        levels.append(segments := store(_explode_segments(annotated_docs, window)))
    return levels, reduce(DataFrame.union, final_parts)


def _find_duplicate_ranges(
    distinct: DataFrame, window: int, layout: PartitionConfig
) -> DataFrame:
    """Return ``digest, first, last``: the ranges of each segment covered by duplicate windows."""
    size_stats = distinct.selectExpr(
        "sum(least(copies, 2) * length(text))", "max(length(text))"
    )
    n_bytes, max_length = size_stats.first()
    n_blocks = (n_bytes or 0) // layout.block_bytes + 1
    parallelism = distinct.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_blocks, 2 * parallelism), n_blocks // _BLOCKS_PER_TASK)
    blocks = (
        distinct.withColumn("block", F.pmod(F.xxhash64("anchor"), n_blocks))
        .repartition(n_tasks, "block")
        .groupBy("block")
        .agg(F.expr(f"flatten(collect_list({_COPIES_SQL})) AS texts"))
        .select(
            "texts",
            F.transform("texts", _digest).alias("digests"),
            F.transform("texts", lambda text: F.length(text)).alias("sizes"),
            F.lit(b"").alias("state"),
        )
    )
    width = max(n for n in range(1, layout.symbol_bytes + 1) if window % n == 0)
    step = layout.columns_per_pass
    for column in range((max_length or 0) // width - step, 0, -step):
        previous = blocks
        advance = partial(_advance, window=window, width=width, down_to=column)
        blocks = store(previous.mapInArrow(advance, previous.schema))
        drop_materialized(previous)
    finalize = partial(_finalize_blocks, window=window, width=width)
    return blocks.mapInArrow(finalize, "digest binary, first int, last int")


class _Block:
    """A block's segments as strings of multi-byte symbols, with their partially built BWT.

    ``bounds`` and ``starts`` hold the byte offsets of the segments and strings within the block.
    """

    def __init__(self, row: dict, window: int, width: int):
        self.bounds = sizes_to_bounds(row["sizes"])
        n_offsets = np.minimum(np.diff(self.bounds) - window + 1, width)
        starts = concat_ranges(self.bounds[:-1], n_offsets)
        lengths = (np.repeat(self.bounds[1:], n_offsets) - starts) // width
        longest_first = np.argsort(-lengths, kind="stable")
        self.starts = starts[longest_first]
        lengths = lengths[longest_first]
        if row["state"]:
            self.construction = BwtBuilder.from_bytes(row["state"])
        else:
            symbols = rank_byte_ngrams(
                np.frombuffer(b"".join(row["texts"]), np.uint8), width
            )
            positions = self.starts[:, None] + width * np.arange(lengths[0])
            self.construction = BwtBuilder.begin(
                symbols.take(positions, mode="clip"), lengths
            )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Schema]]:
    for batch in batches:
        yield from (
            (batch.slice(i, 1).to_pylist()[0], batch.schema) for i in range(len(batch))
        )


def _advance(
    batches: Iterator[pa.RecordBatch], window: int, width: int, down_to: int
) -> Iterator[pa.RecordBatch]:
    for row, schema in _iter_rows(batches):
        builder = _Block(row, window, width).construction
        builder.advance(down_to)
        row |= {"texts": [], "state": builder.to_bytes()}
        yield pa.RecordBatch.from_pylist([row], schema)


def _finalize_blocks(
    batches: Iterator[pa.RecordBatch], window: int, width: int
) -> Iterator[pa.RecordBatch]:
    for row, _ in _iter_rows(batches):
        block = _Block(row, window, width)
        block.construction.advance()
        string_indices, columns = np.nonzero(
            block.construction.longest_repeats() >= window // width
        )
        duplicate_starts = np.sort(block.starts[string_indices] + width * columns)
        is_first_copy = np.array([a != b for a, b in pairwise([None, *row["digests"]])])
        duplicate_starts = duplicate_starts[
            np.repeat(is_first_copy, row["sizes"])[duplicate_starts]
        ]
        segment_indices = find_run_indices(duplicate_starts, block.bounds)
        offsets = (duplicate_starts - block.bounds[segment_indices]).astype(np.int32)
        is_run_start = (np.diff(segment_indices, prepend=-1) > 0) | (
            np.diff(duplicate_starts, prepend=0) > window
        )
        yield pa.record_batch(
            {
                "digest": pa.array(row["digests"]).take(segment_indices[is_run_start]),
                "first": offsets[is_run_start],
                "last": offsets[np.roll(is_run_start, -1)] + window,
            }
        )
