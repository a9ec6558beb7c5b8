"""Error and ranking metrics for scored ratings: ``user_id, business_id, stars, prediction``.

Each user's ranking covers only their own held-out businesses. Rankings are rows with positions
rather than arrays, so evaluating a very active user takes no extra memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.ratings import LIKE_THRESHOLD, is_liked, unpivot_sides
from starweave.operators.ordering import running_totals
from starweave.sources.scratch import materialize


def squared_error(prediction_col: str = "prediction") -> Column:
    """Return the squared difference between ``stars`` and the prediction."""
    return F.expr(f"(stars - {prediction_col}) * (stars - {prediction_col})")


def rmse(prediction_col: str = "prediction") -> Column:
    """Return an aggregate expression for root mean squared error, ignoring null predictions."""
    return F.sqrt(F.avg(squared_error(prediction_col)))


def mae(prediction_col: str = "prediction") -> Column:
    """Return an aggregate expression for mean absolute error, ignoring null predictions."""
    return F.expr(f"avg(abs(stars - {prediction_col}))")


def squared_errors_by_id(scored: DataFrame) -> DataFrame:
    """Sum squared errors per user and per business, returning ``side, id, squared_error``."""
    errors = scored.select(unpivot_sides("id"), squared_error().alias("error"))
    return errors.groupBy("side", "id").agg(F.sum("error").alias("squared_error"))


def error_quantiles(
    scored: DataFrame, probabilities: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Return approximate quantiles of the absolute error as ``p, n_scored, abs_error``.

    Uses a mergeable sketch with a relative rank error of at most ``1 / accuracy``.
    """
    abs_error = F.abs(F.col("stars") - F.col("prediction"))
    quantiles = scored.agg(
        F.count("*").alias("n_scored"),
        F.percentile_approx(abs_error, list(probabilities), accuracy).alias("errors"),
    )
    exploded = quantiles.select(
        "*", F.posexplode(F.lit(list(probabilities))).alias("place", "p")
    )
    return exploded.selectExpr("p", "n_scored", "errors[place] AS abs_error")


def rank_businesses(
    scored: DataFrame, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Rank each user's distinct businesses by prediction descending, breaking ties by id.

    Adds ``liked``, a one-based ``position`` and ``likes_so_far``, the running count of likes up to
    and including the current row.
    """
    pairs = scored.groupBy("user_id", "business_id").agg(
        F.max("prediction").alias("prediction"),
        F.bool_or(is_liked(like_threshold)).alias("liked"),
    )
    return running_totals(
        materialize(pairs),
        ["user_id"],
        [F.desc("prediction"), "business_id"],
        position=F.lit(1),
        likes_so_far=F.col("liked").cast("int"),
    )


def user_ranking_measures(ranked: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Compute per-user ``n_liked``, ``avg_precision`` (null without likes) and ``hits_at_<k>``."""
    return ranked.groupBy("user_id").agg(
        F.count_if("liked").alias("n_liked"),
        F.expr("avg(if(liked, likes_so_far / position, NULL)) AS avg_precision"),
        *[F.expr(f"count_if(liked AND position <= {k}) AS hits_at_{k}") for k in ks],
    )


def ranking_summary(ranked: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Return MAP, precision@k and recall@k for each ``k``, over users with at least one like.

    Precision uses ``k`` as its denominator even when a ranking has fewer than ``k`` items.
    """
    metrics_at_k = [
        F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("n_users"),
            F.avg("avg_precision").alias("mean_avg_precision"),
            F.expr(f"avg(hits_at_{k} / {k})").alias("precision_at_k"),
            F.expr(f"avg(hits_at_{k} / n_liked)").alias("recall_at_k"),
        )
        for k in ks
    ]
    user_metrics = user_ranking_measures(ranked, ks).filter("n_liked > 0")
    return user_metrics.agg(F.array(*metrics_at_k).alias("rows")).select(
        F.inline("rows")
    )


def swapped_ranking_summary(
    scored: DataFrame,
    ks: Sequence[int],
    truth_size: int = 3,
    like_threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Compute the legacy metrics, which swap ranking and ground truth and ignore predictions.

    The ranking is a user's liked businesses in id order, and the ground truth is the ``truth_size``
    smallest ids among their scored businesses. The result doesn't measure model quality and is only
    for comparison with old reports.
    """
    ranked_by_id = rank_businesses(
        scored.withColumn("prediction", F.lit(0)), like_threshold
    )
    # Every like in the ground truth is a hit. Hits are ranked first, so each has precision 1.
    user_metrics = ranked_by_id.groupBy("user_id").agg(
        F.bool_or("liked").alias("has_like"),
        F.expr(f"count_if(position <= {truth_size}) AS n_truth"),
        F.expr(f"count_if(position <= {truth_size} AND liked) AS hits"),
    )
    return user_metrics.filter("has_like").agg(
        F.count("*").alias("n_users"),
        F.expr("avg(hits / n_truth) AS mean_avg_precision"),
        *[F.expr(f"avg(least(hits, {k}) / {k}) AS precision_at_{k}") for k in ks],
    )


def ranked_and_liked_lists(ranked: DataFrame, k: int) -> DataFrame:
    """Return ``n_ranked``, ``top`` k ids, all ``liked`` ids and ``hits`` per user with a like."""
    in_top_k = F.col("position") <= k
    top_k = F.sort_array(
        F.collect_list(F.when(in_top_k, F.struct("position", "business_id")))
    )
    user_lists = ranked.groupBy("user_id").agg(
        F.count("*").alias("n_ranked"),
        top_k["business_id"].alias("top"),
        F.sort_array(
            F.collect_list(F.when(F.col("liked"), F.col("business_id")))
        ).alias("liked"),
        F.count_if(in_top_k & F.col("liked")).cast("int").alias("hits"),
    )
    return user_lists.filter(F.size("liked") > 0)


def quality_report(scored: DataFrame, k: int) -> DataFrame:
    """Return per-user error and ranking metrics, plus an overall row with a null ``user_id``.

    The input is read more than once. The ``scored`` output column lists each user's ratings. It is
    joined last, so no metric depends on it and it is pruned if the column is dropped.
    """
    error_aggs = [F.count("*").alias("n_scored"), rmse().alias("rmse")]
    scored_list = F.collect_list(F.struct("business_id", "stars", "prediction")).alias(
        "scored"
    )
    precision_col = f"precision_at_{k}"
    ranking_metrics = user_ranking_measures(rank_businesses(scored), [k]).selectExpr(
        "user_id",
        "n_liked",
        "avg_precision",
        f"if(n_liked > 0, hits_at_{k} / {k}, NULL) AS {precision_col}",
    )
    user_metrics = materialize(
        scored.groupBy("user_id").agg(*error_aggs).join(ranking_metrics, "user_id")
    )
    overall_metrics = user_metrics.selectExpr(
        "coalesce(sum(n_scored), 0) AS n_scored",
        "coalesce(sum(n_liked), 0) AS n_liked",
        "sqrt(sum(rmse * rmse * n_scored) / sum(n_scored)) AS rmse",
        "avg(avg_precision) AS avg_precision",
        f"avg({precision_col}) AS {precision_col}",
    )
    with_lists = user_metrics.join(
        scored.groupBy("user_id").agg(scored_list), "user_id", "left"
    )
    return with_lists.unionByName(overall_metrics, allowMissingColumns=True).select(
        "user_id",
        "scored",
        "n_scored",
        "n_liked",
        "rmse",
        "avg_precision",
        precision_col,
    )
