"""Jaccard similarity join of users on the businesses they like.

Prefix filtering excludes each user's most popular likes from candidate generation, where they would
produce a near cross join. They still count when candidates are verified, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.concurrency import run_concurrently
from starweave.operators.ordering import running_totals
from starweave.operators.overlap import alias_for_pair_join, join_prefixes, index_likes
from starweave.operators.skew import lookup
from starweave.sides import Side
from starweave.sources.scratch import materialize

# Sets are compared in segments of this many consecutive business numbers to bound array sizes.
_SEGMENT_SIZE = 1 << 16
# Prevents floating-point error from pushing an integer-valued threshold above its exact value.
_EPSILON = 1e-9


def users_with_shared_likes(
    ratings: DataFrame, min_jaccard: float = 0.5, min_likes: int = 5
) -> DataFrame:
    """Return ``user_a, user_b, n_shared, jaccard`` for all pairs at or above ``min_jaccard``."""
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}"
        )
    likes, dictionaries = index_likes(ratings)
    users = dictionaries[Side.USER].filter(F.col("n_ratings") >= min_likes)
    likes_with_size = lookup(
        likes, {"user_no": users.selectExpr("id_no AS user_no", "n_ratings AS size")}
    )
    by_segment = likes_with_size.groupBy(
        "user_no", F.expr(f"business_no div {_SEGMENT_SIZE} AS segment"), "size"
    )
    candidates, segments = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(_generate_candidate_pairs(likes_with_size, min_jaccard)),
        lambda: materialize(
            by_segment.agg(F.collect_list("business_no").alias("likes"))
        ),
    )
    similar_pairs = (
        lookup(
            candidates,
            alias_for_pair_join(segments, "user_no", "segment", "size", "likes"),
        )
        .filter("a_segment = b_segment")
        .groupBy("a", "b", "a_size", "b_size")
        .agg(F.expr("sum(size(array_intersect(a_likes, b_likes))) AS n_shared"))
        .selectExpr(
            "a", "b", "n_shared", "n_shared / (a_size + b_size - n_shared) AS jaccard"
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )
    return lookup(
        materialize(similar_pairs), alias_for_pair_join(users, "id_no", "id")
    ).selectExpr(
        "least(a_id, b_id) AS user_a",
        "greatest(a_id, b_id) AS user_b",
        "n_shared",
        "jaccard",
    )


def _generate_candidate_pairs(likes: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``a, b`` passing prefix, length and position filters; ``a`` has more likes."""
    ranked = running_totals(likes, ["user_no"], ["business_no"], remaining=F.lit(1))
    overlap_fraction = threshold / (1 + threshold)

    # At a pair's rarest shared like, both users need enough likes remaining to reach the overlap.
    def select_prefix(side: str, min_fraction: float) -> DataFrame:
        prefix = ranked.filter(
            F.col("remaining") >= min_fraction * F.col("size") - _EPSILON
        )
        return prefix.selectExpr(
            "business_no",
            f"user_no {side}",
            f"size {side}_size",
            f"remaining {side}_remaining",
        )

    ranked = materialize(
        ranked.filter(F.col("remaining") >= threshold * F.col("size") - _EPSILON)
    )
    joined = join_prefixes(
        select_prefix("a", threshold),
        select_prefix("b", 2 * overlap_fraction),
        "business_no",
        "a",
    )
    min_overlap = overlap_fraction * (F.col("a_size") + F.col("b_size")) - _EPSILON
    is_candidate = (F.col("a") < F.col("b")) & (
        F.least("a_remaining", "b_remaining") >= min_overlap
    )
    return joined.filter(is_candidate).select("a", "b").distinct()
