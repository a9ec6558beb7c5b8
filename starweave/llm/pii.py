"""Detect PII with a conditional random field (CRF) over word-shape features.

The CRF assigns each token a BIO tag (beginning, inside or outside a span). It learns the PII kinds
from a small labelled dataset, so it can detect entities that fixed patterns miss, such as names,
street addresses and obfuscated email addresses. Matches of the standard patterns are always
reported too. Documents are tagged within their partitions, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starweave.llm.batches import apply_text_udf, broadcast_with_code, iter_slices
from starweave.llm.crf import SequenceBatch, LinearChainCRF, fit_crf
from starweave.llm.pii_patterns import is_plausible, find_pattern_spans
from starweave.llm.word_shapes import FEATURE_BITS, tokenize

_EXAMPLES_PER_STEP = 50
_SLICE_BYTES = 1 << 19
_SPAN_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "found_by": pa.string(),
    }
)
# Texts are decoded in chunks, split at a line break if possible, else a sentence or word boundary.
_CHUNK_PATTERN = re.compile(
    "|".join(
        rf".{{1,8000}}{end}" for end in (r"(\Z|\n)", r"[a-z]{5}[.!?] ", r"\s", "")
    ),
    re.DOTALL,
)


@dataclass(frozen=True)
class Tagger:
    """A BIO tagger. State 0 is O; kind ``k`` uses state ``2k + 1`` for B and ``2k + 2`` for I."""

    kinds: list[str]
    chain: LinearChainCRF

    def tag(self, texts: Sequence[str]) -> Iterator[tuple[int, str, int, int]]:
        """Viterbi-decode the texts in chunks and yield ``row, kind, start, end`` for each span."""
        chunk_matches = [
            (row, match)
            for row, text in enumerate(texts)
            for match in _CHUNK_PATTERN.finditer(text)
        ]
        chunks = [match[0] for _, match in chunk_matches]
        for batch_slice in iter_slices(pa.array(chunks, pa.string()), _SLICE_BYTES):
            for chunk_idx, kind, start, end in self._decode(chunks[batch_slice]):
                row, match = chunk_matches[batch_slice.start + chunk_idx]
                yield row, kind, match.start() + start, match.start() + end

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's pattern matches, plus the model spans that don't overlap them."""
        texts = texts.to_pylist()
        predictions: list[set] = [set() for _ in texts]
        for row, kind, start, end in self.tag(texts):
            if is_plausible(kind, texts[row][start:end]):
                predictions[row].add((kind, start, end))
        rows = [
            sorted(_combine_detections(text, model_spans))
            for text, model_spans in zip(texts, predictions)
        ]
        return pa.array(rows, pa.list_(_SPAN_TYPE))

    def _decode(self, texts: Sequence[str]) -> Iterator[tuple[int, str, int, int]]:
        tokens = tokenize(texts)
        states = self.chain.viterbi(tokens.batch)
        next_is_inside = np.append((states[1:] > 0) & (states[1:] % 2 == 0), False)[
            : len(states)
        ]
        for first, last in zip(
            np.flatnonzero(states % 2), np.flatnonzero((states > 0) & ~next_is_inside)
        ):
            kind = self.kinds[states[first] // 2]
            yield int(tokens.rows[first]), kind, int(tokens.starts[first]), int(
                tokens.ends[last]
            )


def train_tagger(
    labelled_df: DataFrame, max_examples: int = 5000, epochs: int = 4
) -> Tagger:
    """Train a tagger on short ``text`` rows labelled with ``spans`` of ``kind, start, end``.

    At most ``max_examples`` rows, sampled by hash, are collected to the driver. Rows with null
    spans are negative examples, and spans with a null field are ignored. If there are no labelled
    spans, the tagger detects only the standard patterns.
    """
    rows = labelled_df.select("text", "spans").filter(F.col("text").rlike(r"\S"))
    rows = rows.orderBy(F.xxhash64("text"), "text", "spans").head(max_examples)
    spans = [[*filter(_is_complete_span, row.spans or ())] for row in rows]
    kinds = sorted({span.kind for row_spans in spans for span in row_spans})
    batch_slices = (
        slice(i, i + _EXAMPLES_PER_STEP)
        for i in range(0, len(rows), _EXAMPLES_PER_STEP)
    )
    batches = [
        _build_training_batch([row.text for row in rows[s]], spans[s], kinds)
        for s in batch_slices
    ]

    states = np.arange(2 * len(kinds) + 1)
    is_inside = (states > 0) & (states % 2 == 0)
    allowed_transitions = ~is_inside | ((states[:, None] + 1) // 2 == states // 2)
    non_empty_batches = [(batch, labels) for batch, labels in batches if len(labels)]
    return Tagger(
        kinds,
        fit_crf(non_empty_batches, 1 << FEATURE_BITS, allowed_transitions, epochs),
    )


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``personal_data`` array of ``start, end, kind, found_by`` spans, sorted by start.

    Offsets are in code points. ``found_by`` is ``pattern``, ``model`` or ``both``. Each row is
    tagged independently, and null or empty texts get an empty array.
    """
    tagger_bc = broadcast_with_code(docs.sparkSession, tagger)
    spans = apply_text_udf(
        lambda texts: tagger_bc.value.spans(texts),
        "array<struct<start: int, end: int, kind: string, found_by: string>>",
        slice_bytes=_SLICE_BYTES,
    )
    return docs.withColumn("personal_data", spans)


def _combine_detections(
    text: str, model_spans: set[tuple[str, int, int]]
) -> Iterator[tuple[int, int, str, str]]:
    pattern_mask = bytearray(len(text))
    for kind, start, end in find_pattern_spans(text):
        pattern_mask[start:end] = b"\1" * (end - start)
        yield start, end, kind, (
            "both" if (kind, start, end) in model_spans else "pattern"
        )
    for kind, start, end in model_spans:
        if not any(pattern_mask[start:end]):
            yield start, end, kind, "model"


def _is_complete_span(span: Row | None) -> bool:
    return span is not None and None not in (span.kind, span.start, span.end)


def _build_training_batch(
    texts: list[str], spans: list[list], kinds: list[str]
) -> tuple[SequenceBatch, np.ndarray]:
    """Return a tokenized batch and its BIO labels. If spans overlap, only the first is used."""
    tokens = tokenize(texts)
    labels = np.zeros(len(tokens.rows), np.int64)
    is_line_start = np.zeros(len(labels), bool)
    is_line_start[np.cumsum(tokens.batch.sizes)[:-1]] = True
    for row, row_spans in enumerate(spans):
        for span in row_spans:
            span_mask = (
                (tokens.rows == row)
                & (tokens.ends > span.start)
                & (tokens.starts < span.end)
            )
            if span_mask.any() and not labels[span_mask].any():
                begin_state = 2 * kinds.index(span.kind) + 1
                labels[span_mask] = np.where(
                    is_line_start[span_mask], begin_state, begin_state + 1
                )
                labels[span_mask.argmax()] = begin_state
    return tokens.batch, labels
