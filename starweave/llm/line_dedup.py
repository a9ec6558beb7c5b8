"""Deduplicate lines that match an earlier line exactly or within edit distance 1.

Two distinct lines are one edit apart if deleting a character from one gives the other, or if
deleting the same position from both gives the same string. Hashes of these deletion variants are
used as join keys, and every candidate pair is verified against the text.

Generating all variants would produce one row per character in the corpus. Variants can only match
if both lines agree on everything around the deletion, so lines are prefiltered on that condition:
first per half line, then per block of each remaining half. This causes no false negatives.

A *gap* is a span of a line that may contain the edit. ``head`` and ``tail`` are the lengths of the
prefix and suffix around it, ``context`` hashes that prefix and suffix, and ``surplus`` is 1 if the
line is treated as the longer of the pair. This module uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.corpus import (
    doc_key,
    selective_join,
    store,
    unique_column_name,
    join_annotations,
)
from starweave.sources.scratch import frees_intermediates

MIN_LENGTH = 10


@frees_intermediates
def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_length: int = MIN_LENGTH,
    report_as: str | None = None,
) -> DataFrame:
    """Remove the duplicate lines found by :func:`repeated_lines` from ``text``.

    All rows are preserved, and null text stays null. If ``report_as`` is set, a column of that
    name is added with the removed line numbers.
    """
    duplicates = repeated_lines(docs, max_edits, min_length)
    annotations = store(
        duplicates.groupBy("doc").agg(
            F.sort_array(F.collect_list("line_no")).alias("nos")
        )
    )
    removed_col = report_as or unique_column_name(docs, "removed")

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_col
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the split text to a lambda argument so it is evaluated once rather than once per line.
    deduped_text = F.transform(F.array(F.split("text", "\n")), rebuild_text)[0]
    result = join_annotations(docs, annotations, removed_col).withColumns(
        {
            "text": F.when(F.isnull(removed_col), F.col("text")).otherwise(
                deduped_text
            ),
            removed_col: F.coalesce(removed_col, F.array()),
        }
    )
    return result if report_as else result.drop(removed_col)


@frees_intermediates
def repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc, line_no`` for each line within ``max_edits`` (0 or 1) of an earlier line.

    Lines are zero-indexed and ordered by ``doc_id``, then line number. The earlier line may be in
    the same document, and may itself be a duplicate. Leading and trailing whitespace is ignored,
    and blank lines are skipped. Exact duplicates match at any length; near-duplicates require both
    lines to have at least ``min_length`` characters, since shorter lines can match by chance.
    Duplicate rows are treated as a single document, so their lines do not match each other.
    """
    if max_edits not in (0, 1) or min_length < 1:
        raise ValueError("max_edits must be 0 or 1, and min_length at least 1")
    lines = _explode_lines(docs)
    meets_min_length = F.col("size") >= min_length

    # The half-line context hashes cover the whole line, so they also serve as the exact dedup key.
    contexts = {
        f"context_{n}": _context_hash(*gap) for n, gap in enumerate(_half_line_gaps())
    }
    hashed = store(lines.withColumns(contexts).select("place", "size", *contexts))
    first_occurrences = store(
        hashed.groupBy("size", *contexts).agg(F.min("place").alias("place"))
    )
    duplicates = hashed.select("place").join(
        first_occurrences.select("place"), "place", "left_anti"
    )
    if max_edits:
        exploded_contexts = F.posexplode(F.array(*contexts)).alias("half", "context")
        halves = first_occurrences.filter(meets_min_length).select(
            "place", exploded_contexts
        )
        duplicates = duplicates.union(
            _find_near_duplicates(lines.filter(meets_min_length), halves)
        )
    return duplicates.select("place.*")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return ``place, line, size`` for each non-blank line."""
    stripped = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    return (
        docs.select(doc_key(), "text")
        .select("doc", F.posexplode(stripped).alias("line_no", "line"))
        .selectExpr("struct(doc, line_no) AS place", "line", "length(line) AS size")
        .filter("size > 0")
    )


def _half_line_gaps() -> list[tuple[Column, Column, Column]]:
    """Return ``surplus, head, tail`` for both halves of a line, with ``surplus`` 0 and then 1."""
    gaps = []
    for surplus in (0, 1):
        base_len = F.col("size") - surplus
        middle = F.shiftright(base_len, 1)
        gaps += [
            (F.lit(surplus), F.lit(0), base_len - middle),
            (F.lit(surplus), middle, F.lit(0)),
        ]
    return gaps


def _context_hash(surplus: Column, head: Column, tail: Column) -> Column:
    return F.xxhash64(
        F.col("size") - surplus, head, F.left("line", head), F.right("line", tail)
    )


def _find_near_duplicates(lines: DataFrame, halves: DataFrame) -> DataFrame:
    """Return the ``place`` of each distinct line that is one edit away from an earlier line."""
    halves = _filter_shared_contexts(
        halves.withColumn("surplus", F.shiftright("half", 1))
    )
    halves_by_line = store(
        halves.groupBy("place").agg(F.collect_list("half").alias("halves"))
    )
    candidate_lines = store(
        selective_join(
            lines, halves_by_line, "place", like=halves_by_line
        ).dropDuplicates(["place"])
    )
    variants = _hash_deletion_variants(
        _filter_shared_contexts(store(_blocks(candidate_lines)))
    )
    return _verify_pairs(store(_find_candidate_pairs(store(variants))), candidate_lines)


def _filter_shared_contexts(gaps: DataFrame) -> DataFrame:
    """Keep gaps whose context is shared by multiple lines, at least one with ``surplus`` 0."""
    counts = gaps.groupBy("context").agg(
        F.expr("count(*) > 1 AND min(surplus) = 0 AS is_shared")
    )
    return selective_join(
        gaps, store(counts.filter("is_shared").select("context")), "context"
    )


def _blocks(candidate_lines: DataFrame) -> DataFrame:
    """Split each half line into smaller gaps, with their text as ``core``.

    Each gap requires a scan of the line, and each of its variants a scan of ``core``. Scaling the
    block count with the cube root of the half's width balances the two costs.
    """
    gap_fields = ("surplus", "head", "tail")
    halves = F.array(
        *(
            F.struct(*(x.alias(n) for x, n in zip(gap, gap_fields)))
            for gap in _half_line_gaps()
        )
    )
    return (
        candidate_lines.select(
            "place", "line", "size", F.explode("halves").alias("half")
        )
        .withColumn("gap", halves[F.col("half")])
        .select("place", "line", "size", "gap.*")
        .withColumn("width", F.expr("bigint(size - surplus - head - tail)"))
        .withColumn(
            "n_blocks", F.expr("greatest(int(least(2 * cbrt(width), width)), 1)")
        )
        .withColumn("block", F.expr("explode(sequence(0, n_blocks - 1))"))
        .withColumns(
            {
                "head": F.expr("int(head + width * block DIV n_blocks)"),
                "tail": F.expr("int(tail + width - width * (block + 1) DIV n_blocks)"),
            }
        )
        .select(
            "place",
            *gap_fields,
            _context_hash(*map(F.col, gap_fields)).alias("context"),
            _gap_substring("line"),
        )
    )


def _gap_substring(line_col: str) -> Column:
    size = F.length(line_col) - F.col("head") - F.col("tail")
    return F.substring(line_col, F.col("head") + 1, size).alias("core")


def _hash_deletion_variants(gaps: DataFrame) -> DataFrame:
    """Hash each single-character deletion within a gap, as well as the unmodified line.

    Equal-length lines must delete the same position, so their hash includes it. As a result, lines
    with ``surplus`` 0 are one edit away from every other line that shares their ``variant``.
    """
    deletion_expr = "left(core, at - 1) || substring(core, at + 1)"
    return gaps.selectExpr(
        "*", "explode(sequence(surplus, length(core))) AS at"
    ).selectExpr(
        f"xxhash64(context, {deletion_expr}, if(surplus = 0, at, 0)) AS variant",
        "place",
        "surplus",
        "head",
        "tail",
    )


def _find_candidate_pairs(variants: DataFrame) -> DataFrame:
    """For each variant, pair its lines with the earliest of them that has ``surplus`` 0."""
    earliest = (
        variants.filter("surplus = 0")
        .groupBy("variant")
        .agg(F.min("place").alias("other"))
    )
    return (
        variants.join(earliest, "variant")
        .filter("place != other")
        .selectExpr(
            "greatest(place, other) place", "least(place, other) other", "head", "tail"
        )
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, candidate_lines: DataFrame) -> DataFrame:
    """Return the later ``place`` of each pair whose texts are confirmed to be one edit apart."""
    return (
        pairs.join(candidate_lines.select("place", "line"), "place")
        .join(candidate_lines.selectExpr("place AS other", "line AS earlier"), "other")
        .filter("left(line, head) = left(earlier, head)")
        .filter("right(line, tail) = right(earlier, tail)")
        .filter(
            F.levenshtein(_gap_substring("line"), _gap_substring("earlier"), 1) >= 0
        )
        .select("place")
        .distinct()
    )
