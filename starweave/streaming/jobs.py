"""Streaming job entry points.

Each job streams a source table, processes all available input, and returns the current result.
Rerunning with the same ``out_dir`` resumes from the checkpoint. To run a job continuously, build
its streaming table with :mod:`starweave.streaming.feeds` and call ``start`` with a trigger.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starweave.functions.ratings import is_valid_rating
from starweave.operators.factorization import fit, load_or_fit
from starweave.operators.model import RANK_ONE, union_sides
from starweave.operators.popularity import most_liked
from starweave.operators.recommendations import TOP_K, recommend
from starweave.operators.splits import DEFAULT_CUTOFF, split_by_delivery
from starweave.sources.exports import RATING_EXPORT
from starweave.sources.scratch import frees_intermediates, resolve_output_dir
from starweave.sources.store import VersionedStore, Version
from starweave.sources.tables import read_ratings, stream_table
from starweave.streaming import feeds


def stream_review_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest review JSON, appending deduplicated ratings and quarantining invalid lines."""
    output_path = resolve_output_dir(spark, out_dir)
    lines = RATING_EXPORT.stream(spark, data_dir)
    quarantine_query = feeds.rejected_lines(lines, f"{output_path}/quarantine").start(
        availableNow=True
    )
    try:
        return feeds.distinct_ratings(lines, f"{output_path}/ratings").catch_up()
    finally:
        quarantine_query.awaitTermination()


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and business, handling late and duplicate reviews."""
    output_path = resolve_output_dir(spark, out_dir)
    return feeds.latest_ratings(
        _stream_ratings(spark, data_dir), output_path
    ).catch_up()


def stream_id_numbers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign stable, dense indices to users and businesses as they first appear."""
    output_path = resolve_output_dir(spark, out_dir)
    return feeds.id_numbers(_stream_ratings(spark, data_dir), output_path).catch_up()


def stream_weekly_business_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track weekly review volume and mean stars per business.

    Late reviews count towards the week in which they were written.
    """
    output_path = resolve_output_dir(spark, out_dir)
    totals = feeds.weekly_totals(
        _stream_ratings(spark, data_dir), output_path
    ).catch_up()
    return totals.selectExpr(
        "* EXCEPT (total_stars)", "total_stars / n_reviews AS mean_stars"
    )


@frees_intermediates
def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Track the daily RMSE and coverage of the rank-one model that was frozen at ``cutoff``."""
    output_path = resolve_output_dir(spark, out_dir)
    train, _ = split_by_delivery(read_ratings(spark, data_dir), cutoff)
    model = load_or_fit(
        VersionedStore(spark, f"{output_path}/model"),
        f"before-{cutoff}",
        train,
        RANK_ONE,
    )
    _, ratings_stream = split_by_delivery(_stream_ratings(spark, data_dir), cutoff)
    totals = feeds.daily_errors(
        ratings_stream, f"{output_path}/error-totals-{cutoff}", model
    ).catch_up()
    return totals.selectExpr(
        "* EXCEPT (squared_error)", "sqrt(try_divide(squared_error, n_scored)) AS rmse"
    )


@frees_intermediates
def stream_user_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Update user vectors as reviews arrive, using business factors frozen at ``cutoff``."""
    output_path = resolve_output_dir(spark, out_dir)
    history = read_ratings(spark, data_dir)
    train, _ = split_by_delivery(history, cutoff)
    model = load_or_fit(
        VersionedStore(spark, f"{output_path}/model"), f"before-{cutoff}", train
    )
    ratings_stream = _stream_ratings(spark, data_dir)
    users = feeds.user_vectors(
        ratings_stream, f"{output_path}/users-{cutoff}", model, history
    ).catch_up()
    return union_sides(users, model.businesses).select(
        "side", "id", "n_ratings", "vector"
    )


@frees_intermediates
def stream_answer_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve each request once from the model, with a popularity fallback for cold-start users."""
    output_path = resolve_output_dir(spark, out_dir)
    store = VersionedStore(spark, f"{output_path}/serving")
    serving_version = store.latest() or _publish_recommendations(
        store, read_ratings(spark, data_dir)
    )
    requests = stream_table(spark, data_dir, "rec_requests")
    recommendations = serving_version.table("lists")
    popular_ids = serving_version.facts["popular"]
    return feeds.serve_requests(
        requests, f"{output_path}/answers", recommendations, popular_ids
    ).catch_up()


def _stream_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "reviews").filter(is_valid_rating())


def _publish_recommendations(store: VersionedStore, ratings: DataFrame) -> Version:
    """Precompute and commit all recommendations so that they stay consistent across restarts."""
    recommendations = recommend(fit(ratings)).selectExpr(
        "id AS user_id",
        "matches.id AS business_ids",
        "vector::array<float> AS user_vector",
        "matches.vector::array<array<float>> AS business_vectors",
    )
    return store.commit({"lists": recommendations}, popular=most_liked(ratings, TOP_K))
