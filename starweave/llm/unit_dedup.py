"""Hash-based deduplication of lines and paragraphs.

Each unit is normalised and hashed, the digests are grouped across the corpus, and all but the first
occurrence are removed. Only digests and offsets are shuffled to find the duplicates.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.batches import apply_text_udf, records
from starweave.llm.corpus import (
    doc_key,
    find_duplicate_keys,
    prefilter_by_keys,
    store,
    join_annotations,
)
from starweave.llm.spans import Span, remove_spans
from starweave.operators.skew import lookup
from starweave.sources.scratch import frees_intermediates

# Trailing separator for each kind of unit. It is part of the unit and is removed with it.
UNIT_SEPARATORS = {"line": re.compile(r"\n"), "paragraph": re.compile(r"\n\s*\n")}
SENTENCE_END = re.compile(r"[.!?][ \t]+|[。！？]")


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting texts into units and deciding which duplicates to remove.

    Args:
        kind: ``line`` or ``paragraph``.
        min_sentence: minimum sentence length in characters; shorter sentences are merged with the
            next. Sentences are also hashed, to detect passages pasted into the middle of a unit.
            ``None`` disables sentence hashing.
        min_run: minimum number of consecutive duplicate characters required to remove sentences,
            ignoring whitespace between them. This preserves short phrases that recur by chance.
            Whole lines or paragraphs are removed regardless of length.
    """

    kind: str = "line"
    min_sentence: int | None = 30
    min_run: int = 30

    def __post_init__(self) -> None:
        if self.kind not in UNIT_SEPARATORS:
            raise ValueError(f"kind must be one of {sorted(UNIT_SEPARATORS)}")

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the start and end offsets of each unit in ``text``."""
        for start, end in _split_span(text, 0, len(text), UNIT_SEPARATORS[self.kind]):
            yield start, end
            if self.min_sentence is not None:
                end = start + len(text[start:end].rstrip())
                sentences = _split_span(text, start, end, SENTENCE_END)[:-1]
                if boundaries := [
                    b for a, b in sentences if b - a >= self.min_sentence
                ]:
                    yield from pairwise([start, *boundaries, end])

    def digests(self, texts: pa.Array) -> pa.Array:
        """Return the offsets and both halves of the 128-bit digest of each non-blank unit."""
        positions, digests = [], []
        for row, text in enumerate(texts.to_pylist()):
            for start, end in self.spans(text):
                if unit := normalise(text[start:end]):
                    positions += (row, start, end)
                    digests.append(xxhash.xxh3_128_digest(unit.encode()))
        rows, starts, ends = np.array(positions, np.int32).reshape(-1, 3).T
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        return records(rows, len(texts), start=starts, end=ends, high=high, low=low)

    def long_runs(self, text: str, duplicate_spans: Iterable[Span]) -> list[Span]:
        """Merge sorted, disjoint spans across whitespace and return those long enough to remove.

        Whole lines or paragraphs within a run always qualify.
        """
        runs: list[list[int]] = []
        for start, end in duplicate_spans:
            if runs and text[runs[-1][1] : start].isspace():
                runs[-1][1:] = end, runs[-1][2] + end - start
            else:
                runs.append([start, end, end - start])

        parts = _split_span(text, 0, len(text), UNIT_SEPARATORS[self.kind])
        unit_spans = [(a, b) for a, b in parts if not text[a:b].isspace()]
        starts = [a for a, _ in unit_spans]
        ends = [b for _, b in unit_spans]
        to_remove = []
        for start, end, n_duplicate_chars in runs:
            if n_duplicate_chars >= self.min_run:
                to_remove.append((start, end))
            elif contained := unit_spans[
                bisect_left(starts, start) : bisect_right(ends, end)
            ]:
                to_remove.append((contained[0][0], contained[-1][1]))
        return to_remove


def normalise(unit: str) -> str:
    """Apply NFKC normalisation and case folding, and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


@frees_intermediates
def remove_repeated_units(
    docs: DataFrame, units: UnitConfig = UnitConfig(), rank: Column | None = None
) -> DataFrame:
    """Remove :func:`repeated_units` from ``text``, except for isolated short sentences.

    Adds ``removed``, the ``start, end`` of each removed span in code points of the original text.
    No rows are dropped, and null texts stay null.
    """
    by_document = repeated_units(docs, units, rank).groupBy("doc")
    doc_spans = store(
        by_document.agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    return remove_spans(
        join_annotations(docs, doc_spans, "removed"), "removed", choose=units.long_runs
    )


@frees_intermediates
def repeated_units(
    docs: DataFrame, units: UnitConfig = UnitConfig(), rank: Column | None = None
) -> DataFrame:
    """Return ``doc, start, end`` for each unit that duplicates an earlier one.

    ``first_doc_id, first_start`` locate the first occurrence. Units are ordered by ``rank``, if
    given, then by ``doc_id`` and offset, with nulls first. Duplicate rows are treated as a single
    document, so their units do not count as duplicates of each other.
    """
    digests = apply_text_udf(
        units.digests, "array<struct<start: int, end: int, high: long, low: long>>"
    )
    rank_col = (F.lit(0) if rank is None else rank).alias("rank")
    hashed = store(docs.select(doc_key(), rank_col, digests.alias("units")))
    all_units = hashed.select("doc", "rank", F.inline("units"))

    candidates = prefilter_by_keys(
        all_units, find_duplicate_keys(all_units, "high"), "high"
    )
    candidates = store(
        candidates.selectExpr("struct(high, low) digest", "rank", "doc", "start", "end")
    )
    first_occurrences = candidates.groupBy("digest").agg(
        F.expr("min(struct(rank, doc, start)) AS first")
    )
    return (
        lookup(candidates, {"digest": store(first_occurrences)})
        .filter("doc != first.doc OR start != first.start")
        .selectExpr(
            "doc",
            "start",
            "end",
            "first.doc.doc_id AS first_doc_id",
            "first.start AS first_start",
        )
    )


def _split_span(text: str, start: int, end: int, separator: re.Pattern) -> list[Span]:
    boundaries = [
        start,
        *(match.end() for match in separator.finditer(text, start, end)),
    ]
    return list(pairwise(boundaries if boundaries[-1] == end else [*boundaries, end]))
