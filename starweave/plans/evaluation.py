"""Evaluate models and baselines on held-out ratings.

All jobs use the same 80/20 train/test split, so their metrics are comparable. A test rating is
*scored* if both its user and its business appear in the training set.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.ratings import (
    activity_bucket,
    clamp_stars,
    is_valid_stars,
    unpivot_sides,
)
from starweave.functions.vectors import to_float_vector
from starweave.operators import metrics
from starweave.operators.baselines import mean_stars, with_training_means
from starweave.operators.bootstrap import rmse_interval
from starweave.operators.factorization import fit, fit_with_offsets
from starweave.operators.model import RANK_ONE, Settings, union_sides
from starweave.operators.profile import cold_start_counts
from starweave.operators.recommendations import TOP_K, retrieval_hits
from starweave.operators.splits import split_holdout
from starweave.sources.scratch import (
    frees_intermediates,
    materialize,
    materialize_with_metrics,
    resolve_output_dir,
)
from starweave.sources.store import VersionedStore
from starweave.sources.tables import read_ratings

logger = logging.getLogger(__name__)

RANKING_DEPTHS = (3, 5)
ERROR_QUANTILES = (0.5, 0.75, 0.9, 0.99)
_REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars")


@frees_intermediates
def predict_held_out(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return unclamped predictions and factor vectors for the scored test ratings."""
    train, test = split_holdout(read_ratings(spark, data_dir))
    predictions = fit(train, settings).predict(test)
    vector_cols = [to_float_vector("user_vector"), to_float_vector("business_vector")]
    return predictions.select(
        *_REVIEW_COLUMNS, F.col("prediction").cast("float"), *vector_cols
    )


@frees_intermediates
def predict_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a display-ready prediction for every test rating, with a cold-start fallback.

    Scored ratings use the model with bias terms, clamped to the star range. The rest fall back to
    the business mean, then to the global mean. ``source`` marks each row as model or fallback.
    """
    train, test = split_holdout(read_ratings(spark, data_dir))
    global_mean = mean_stars(train)
    predictions = fit_with_offsets(train, global_mean or 0.0).predict(
        test, keep_cold=True
    )
    final_prediction = F.coalesce(
        clamp_stars(F.col("prediction")), "business_mean_stars", F.lit(global_mean)
    )
    source = F.when(F.isnull("prediction"), "fallback").otherwise("model")
    return predictions.select(
        *_REVIEW_COLUMNS, source.alias("source"), final_prediction.alias("prediction")
    )


@frees_intermediates
def evaluate_fixed_model(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report RMSE, average precision and precision@3 per user and overall (null user id)."""
    predictions = predict_held_out(spark, data_dir, settings).select(
        *_REVIEW_COLUMNS[1:], "prediction"
    )
    return metrics.quality_report(materialize(predictions), TOP_K)


@frees_intermediates
def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test ratings by cold-start status to show how many the metrics exclude."""
    return cold_start_counts(*split_holdout(read_ratings(spark, data_dir)))


@frees_intermediates
def held_out_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rank-one model's test error with global, user and business mean baselines."""
    train, test = split_holdout(read_ratings(spark, data_dir))
    model = fit(train, RANK_ONE)
    global_mean = model.businesses.selectExpr(
        "sum(mean_stars * n_ratings) / sum(n_ratings)"
    ).first()[0]
    predictions = model.predict(test).withColumn(
        "overall_mean_stars", F.lit(global_mean).cast("double")
    )
    predictors = {
        "overall_mean": "overall_mean_stars",
        "user_mean": "user_mean_stars",
        "business_mean": "business_mean_stars",
        "rank_one": "prediction",
    }
    metric_structs = [
        F.struct(
            F.lit(name).alias("predictor"),
            F.count("*").alias("n_scored"),
            metrics.rmse(column).alias("rmse"),
            metrics.mae(column).alias("mae"),
        )
        for name, column in predictors.items()
    ]
    return predictions.agg(F.array(*metric_structs).alias("rows")).select(
        F.inline("rows")
    )


@frees_intermediates
def error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rank-one model's test error, bucketed by each id's training rating count."""
    unpivoted = _score_with_rank_one(spark, data_dir).select(
        unpivot_sides("n_ratings"), "stars", "prediction"
    )
    return unpivoted.groupBy("side", activity_bucket("n_ratings").alias("band")).agg(
        F.count("*").alias("n_scored"),
        F.avg("stars").alias("mean_stars"),
        F.avg("prediction").alias("mean_prediction"),
        metrics.rmse().alias("rmse"),
        F.count_if(~is_valid_stars(F.round("prediction", 6))).alias("n_off_scale"),
    )


@frees_intermediates
def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the rank-one model's absolute test errors."""
    return metrics.error_quantiles(
        _score_with_rank_one(spark, data_dir), ERROR_QUANTILES
    )


@frees_intermediates
def rmse_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for the rank-one test RMSE to separate gains from noise."""
    return rmse_interval(_score_with_rank_one(spark, data_dir))


@frees_intermediates
def held_out_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three test businesses by mean rating, alongside those they liked."""
    ranked = metrics.rank_businesses(_score_with_mean_stars(spark, data_dir))
    return metrics.ranked_and_liked_lists(ranked, TOP_K).withColumnRenamed(
        "top", "top_three"
    )


@frees_intermediates
def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline ranking metrics by ranking businesses on their mean rating."""
    ranked = metrics.rank_businesses(_score_with_mean_stars(spark, data_dir))
    return metrics.ranking_summary(ranked, RANKING_DEPTHS)


@frees_intermediates
def ranking_metrics_swapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy ranking metrics. Use only for comparison with earlier reports."""
    return metrics.swapped_ranking_summary(
        _score_with_mean_stars(spark, data_dir), RANKING_DEPTHS
    )


@frees_intermediates
def catalogue_hit_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate full-catalogue retrieval against the businesses users liked in the test set.

    Returns the model's vectors with each user's ``n_liked``, ``hits`` and ``recall``. The hit rate
    and mean recall across users are logged and committed as version metadata in ``out_dir``.
    """
    train, test = split_holdout(read_ratings(spark, data_dir))
    model = fit(train)
    users, summary = materialize_with_metrics(
        retrieval_hits(model, train, test),
        n_users=F.count("recall"),
        hit_rate=F.avg(F.signum("recall")),
        mean_recall=F.avg("recall"),
    )
    logger.info("users with a liked candidate: %s", summary)
    VersionedStore(spark, resolve_output_dir(spark, out_dir)).commit(
        {}, "report", **summary
    )
    vectors = union_sides(users, model.businesses)
    return vectors.select("side", "id", "vector", "n_liked", "hits", "recall")


def _score_with_rank_one(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = split_holdout(read_ratings(spark, data_dir))
    return fit(train, RANK_ONE).predict(test)


def _score_with_mean_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict scored ratings with the business mean, rounded to nine decimals for stable ties."""
    train, test = split_holdout(read_ratings(spark, data_dir))
    with_means = with_training_means(test, train)
    return with_means.withColumn("prediction", F.round("business_mean_stars", 9))
