"""Utilities for text spans: arrays of structs with a ``start`` and an exclusive ``end``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.batches import apply_text_udf
from starweave.llm.corpus import unique_column_name

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping and adjacent spans, and return them sorted by start."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def remove_spans(
    docs: DataFrame,
    spans_col: str,
    output_col: str = "text",
    *,
    in_bytes: bool = False,
    mark: str = "",
    choose: Callable[[str, list[Span]], list[Span]] | None = None,
) -> DataFrame:
    """Remove spans from ``text`` and write the result to ``output_col``.

    The merged spans that were removed go into ``removed``. Only texts with spans leave the JVM.

    Args:
        spans_col: name of a column of spans, which may be null, unsorted or overlapping.
        in_bytes: treat offsets as UTF-8 bytes instead of code points, and produce binary output.
        mark: replacement text for each removed span.
        choose: callback that selects which of a text's merged spans to remove.
    """
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    output_type, replacement = (
        (pa.binary(), mark.encode()) if in_bytes else (pa.string(), mark)
    )

    def replace_spans(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        rows = []
        for text, row_spans in zip(
            texts.cast(output_type).to_pylist(), batch_spans.to_pylist()
        ):
            merged = merge_spans(
                (span["start"], span["end"]) for span in row_spans or ()
            )
            merged = choose(text, merged) if choose else merged
            offsets = [0, *(offset for span in merged for offset in span), len(text)]
            rows.append(
                (
                    replacement.join(
                        text[a:b] for a, b in zip(offsets[::2], offsets[1::2])
                    ),
                    merged,
                )
            )
        return pa.array(
            rows, pa.struct({"rest": output_type, "spans": pa.list_(span_type)})
        )

    result_col = unique_column_name(docs, "cut")
    has_spans = F.size(spans_col) > 0
    result_schema = f"rest {output_type}, spans array<struct<start: int, end: int>>"
    original_text = (
        F.coalesce("text", F.lit("")).cast("binary") if in_bytes else F.col("text")
    )
    output_text = F.when(has_spans, F.col(result_col)["rest"]).otherwise(original_text)
    udf_result = apply_text_udf(
        replace_spans,
        result_schema,
        F.col(spans_col),
        text=F.when(has_spans, F.col("text")),
    )
    return (
        docs.withColumn(result_col, udf_result)
        .withColumns({output_col: output_text, "removed": F.col(result_col)["spans"]})
        .drop(result_col)
    )


def redact(docs: DataFrame, spans_col: str, mark: str = "[redacted]") -> DataFrame:
    """Replace the spans in ``spans_col``, such as PII or secrets, with ``mark`` in ``text``."""
    return remove_spans(docs, spans_col, mark=mark)


def format_spans(spans: Column, kinds: Sequence[str], sort_by: Sequence[str]) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries.

    ``sort_by`` lists the sort keys, chosen from ``kind`` and ``start``. Kinds follow the order of
    ``kinds``, with unlisted kinds last.
    """

    def to_sortable_struct(span: Column) -> Column:
        kind_rank = F.array_position(
            F.array_append(F.lit(list(kinds)), span["kind"]), span["kind"]
        )
        sort_keys = {"kind": F.struct(kind_rank, span["kind"]), "start": span["start"]}
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            *(sort_keys[key].alias(key) for key in sort_by), label.alias("label")
        )

    return F.array_join(
        F.sort_array(F.transform(spans, to_sortable_struct))["label"], ","
    )
