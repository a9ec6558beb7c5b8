"""Detect credentials by matching known patterns and testing tokens for randomness.

Uses only built-in Spark functions, and shuffles only the matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.corpus import doc_key, store, join_annotations
from starweave.llm.randomness import filter_random_tokens, with_p_values
from starweave.operators.skew import lookup
from starweave.sources.scratch import frees_intermediates

# Known patterns: an assignment to a credential keyword, an access key id, and a long hex string.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
MIN_ASSIGNED_LENGTH = 8
# The kind given to tokens that match no known pattern but pass the randomness tests.
RANDOM = "random"

_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"


@frees_intermediates
def find_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.02
) -> DataFrame:
    """Add a ``secrets`` array with each row's :func:`secret_spans`, sorted by ``start``.

    Null or empty texts get an empty array, and duplicate rows all get the same spans.
    """
    spans_df = secret_spans(docs, min_length, false_discovery_rate)
    span = F.struct("start", "end", "kind", "value_start")
    annotations_df = store(
        spans_df.groupBy("doc").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    annotated_df = join_annotations(docs, annotations_df, "secrets")
    return annotated_df.withColumn("secrets", F.coalesce("secrets", F.array()))


@frees_intermediates
def secret_spans(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.02
) -> DataFrame:
    """Return ``doc, kind, start, end, value_start`` for each secret, with offsets in code points.

    Matches of :data:`PATTERNS` are leftmost and don't overlap within a kind. An assignment's span
    includes the keyword, and the secret itself begins at ``value_start``.

    Each distinct token of at least ``min_length`` characters is also tested once for randomness.
    Tokens retained by :func:`~starweave.llm.randomness.filter_random_tokens` are reported as
    ``random``, unless a known pattern match covers them. A higher ``false_discovery_rate``
    filters out more tokens.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    token_pattern = f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}"
    matches_df = store(_find_matches(docs, PATTERNS | {RANDOM: token_pattern}))
    candidates_df = matches_df.filter(F.col("kind") == RANDOM)
    p_values_df = store(with_p_values(candidates_df.select("token").distinct()))
    random_tokens_df = store(
        filter_random_tokens(p_values_df, false_discovery_rate).select("token")
    )
    random_matches_df = lookup(
        candidates_df.filter("NOT is_covered"), {"token": random_tokens_df}, "left_semi"
    )
    secrets_df = matches_df.filter(F.col("kind") != RANDOM).unionByName(
        random_matches_df
    )
    return secrets_df.selectExpr(
        "doc", "kind", "start", "end", "end - length(token) AS value_start"
    )


def _find_matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Return ``doc, kind, start, end, token`` per match, and whether a known pattern covers it."""
    extracted_df = docs.select(
        doc_key(),
        "text",
        *(
            F.regexp_extract_all("text", F.lit(p), 0).alias(kind)
            for kind, p in patterns.items()
        ),
    )
    matches = F.concat(
        *(
            _matches_with_offset_deltas(kind, pattern)
            for kind, pattern in patterns.items()
        )
    )
    assigned_value = F.regexp_extract("match", PATTERNS["assign"], 2)
    known_match_end = F.when(F.col("kind") != RANDOM, F.col("end")).otherwise(0)
    kind_window = Window.partitionBy("doc", "kind")
    doc_window = Window.partitionBy("doc")
    return (
        extracted_df.select("doc", F.inline(matches))
        .distinct()
        .repartition("doc")
        .withColumn(
            "end", F.sum("stride").over(kind_window.orderBy("number")).cast("int")
        )
        .withColumn("start", F.col("end") - F.length("match"))
        .withColumn(
            "token",
            F.when(F.col("kind") == "assign", assigned_value).otherwise(F.col("match")),
        )
        .filter(
            (F.col("kind") != "assign") | (F.length("token") >= MIN_ASSIGNED_LENGTH)
        )
        .withColumn(
            "is_covered",
            F.max(known_match_end).over(doc_window.orderBy("start")) >= F.col("end"),
        )
        .select("doc", "kind", "start", "end", "token", "is_covered")
    )


def _matches_with_offset_deltas(kind: str, pattern: str) -> Column:
    """Return the matches of a kind, each with its end offset relative to the previous match's end.

    Spark doesn't return match offsets, so they are derived from the gaps between matches, which
    come from splitting the text on the pattern.
    """

    def build_match_struct(pair: Column, idx: Column) -> Column:
        offset_delta = F.length(pair["gap"]) + F.length(pair[kind])
        fields = {
            "kind": F.lit(kind),
            "number": idx,
            "match": pair[kind],
            "stride": offset_delta,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    gaps = F.when(F.size(kind) > 0, F.slice(F.split("text", pattern), 1, F.size(kind)))
    return F.transform(
        F.arrays_zip(kind, F.coalesce(gaps, F.array()).alias("gap")), build_match_struct
    )
