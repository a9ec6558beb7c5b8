"""Aggregations of likes, and popularity-based recommendations for cold-start users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.ratings import LIKE_THRESHOLD, is_liked
from starweave.operators.ordering import with_distributed_row_number, running_totals
from starweave.operators.skew import lookup
from starweave.sources.scratch import materialize


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return one row per ``user_id, business_id``, flagged ``liked`` if any rating is a like."""
    return ratings.groupBy("user_id", "business_id").agg(
        F.bool_or(is_liked()).alias("liked")
    )


def rated_and_liked_sets(
    ratings: DataFrame, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Return each user's sorted ``rated`` and ``liked`` business ids, with their counts.

    Ids are deduplicated map-side, so row size is bounded by the catalogue rather than by the
    user's number of ratings.
    """
    liked_id = F.when(is_liked(like_threshold), F.col("business_id"))
    sets = ratings.groupBy("user_id").agg(
        F.sort_array(F.collect_set("business_id")).alias("rated"),
        F.sort_array(F.collect_set(liked_id)).alias("liked"),
    )
    return sets.selectExpr(
        "*", "bigint(size(rated)) AS n_rated", "bigint(size(liked)) AS n_liked"
    )


def count_likers(pairs: DataFrame) -> DataFrame:
    """Return ``business_id, n_likers`` for every business in the output of :func:`rated_pairs`."""
    return pairs.groupBy("business_id").agg(F.count_if("liked").alias("n_likers"))


def most_liked(ratings: DataFrame, k: int) -> list[str]:
    """Return the ids of the ``k`` rated businesses liked by the most users."""
    top_k = (
        count_likers(rated_pairs(ratings))
        .orderBy(F.desc("n_likers"), "business_id")
        .take(k)
    )
    return [row.business_id for row in top_k]


def popular_unrated(users: DataFrame, ratings: DataFrame, k: int) -> DataFrame:
    """Add ``pos, business_id, n_likers`` for each user's ``k`` most liked unrated businesses.

    Avoids candidate generation by ranking businesses by popularity. The rank of a user's n-th
    unrated business is n plus the number of their rated businesses that are preceded by fewer than
    n unrated ones. The result is exact regardless of how many businesses a user has rated.
    """
    pairs = materialize(rated_pairs(ratings))
    like_counts = count_likers(pairs).filter("n_likers > 0")
    ranking = materialize(
        with_distributed_row_number(
            like_counts, [], [F.desc("n_likers"), "business_id"]
        )
    )

    rated = lookup(
        pairs.drop("liked"), {"business_id": ranking.select("business_id", "place")}
    )
    numbered = running_totals(
        rated.drop("business_id"), ["user_id"], ["place"], nth=F.lit(1)
    )
    offsets = [F.count_if(F.col("place") - F.col("nth") < n) for n in range(1, k + 1)]
    by_user = numbered.filter(f"place - nth < {k}").groupBy("user_id")
    slots = users.join(
        by_user.agg(F.array(*offsets).alias("skips")), "user_id", "left"
    ).select(
        *users.columns,
        F.posexplode(F.coalesce("skips", F.lit([0] * k))).alias("slot", "skip"),
    )
    target_ranks = slots.selectExpr(
        *users.columns, "slot + 1 AS pos", "slot + 1 + skip AS place"
    )
    return lookup(target_ranks, {"place": ranking}).drop("place")
