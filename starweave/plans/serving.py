"""Jobs that generate and publish recommendations.

Most jobs here return the whole model, one row per ``side`` and ``id``, with recommendations
alongside the factor vectors, so that every score can be checked against the vectors it came from.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.concurrency import run_concurrently
from starweave.operators import recommendations
from starweave.operators.factorization import fit, load_or_fit
from starweave.operators.model import FactorModel, Settings, union_sides
from starweave.operators.popularity import popular_unrated
from starweave.operators.reasons import strongest_reasons
from starweave.operators.recommendations import TOP_K, format_matches, recommend
from starweave.operators.records import merge_into, outcome
from starweave.operators.search import VectorIndex
from starweave.operators.shortlists import RESOLUTION, approximate_search
from starweave.operators.skew import lookup
from starweave.operators.splits import DEFAULT_CUTOFF, split_by_delivery
from starweave.sides import Side
from starweave.sources.changelog import UpsertTable
from starweave.sources.fingerprints import ratings_fingerprint
from starweave.sources.scratch import (
    frees_intermediates,
    materialize,
    resolve_output_dir,
)
from starweave.sources.store import VersionedStore
from starweave.sources.tables import read_names, read_ratings, read_table


@frees_intermediates
def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = TOP_K,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train on all ratings, and publish the model and every user's top-k businesses.

    Writes the model to ``out_dir/model`` and the recommendations to ``out_dir/recommendations``.
    """
    base_dir = resolve_output_dir(spark, out_dir)
    draft = VersionedStore(spark, f"{base_dir}/model").draft("model")
    model = fit(read_ratings(spark, data_dir), settings, draft)
    version = model.commit(draft)
    recs = _with_recommendations(recommend(model, k)).select(
        "id", "vector", "recommendations"
    )
    published = VersionedStore(spark, f"{base_dir}/recommendations").commit(
        {"lists": recs}, model=version.name
    )
    return _join_model_vectors(published.table("lists"), model)


@frees_intermediates
def recommend_requested_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Recommend businesses to the users in ``rec_requests``, omitting unknown users.

    Uses the latest model in ``out_dir/model``, and trains one first if there is none.
    """
    store = VersionedStore(spark, f"{resolve_output_dir(spark, out_dir)}/model")
    model = load_or_fit(store, "model", read_ratings(spark, data_dir))
    recs = recommend(model, k, users=read_table(spark, data_dir, "rec_requests"))
    return _join_model_vectors(_with_recommendations(recs), model)


@frees_intermediates
def recommend_unseen(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Recommend the top-k businesses that each user hasn't reviewed yet."""
    ratings = read_ratings(spark, data_dir)
    model = fit(ratings)
    return _join_model_vectors(
        _with_recommendations(recommend(model, k, seen=ratings)), model
    )


@frees_intermediates
def recommend_in_home_city(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Recommend only open businesses in the city where the user reviews most."""
    ratings = read_ratings(spark, data_dir)
    businesses = read_table(spark, data_dir, "businesses")
    model = fit(ratings)
    recs = recommendations.recommend_nearby(model, ratings, businesses, k)
    return _join_model_vectors(_with_recommendations(recs), model, "home_city")


@frees_intermediates
def approx_top_recommendations(
    spark: SparkSession, data_dir: str, k: int = TOP_K, resolution: int = RESOLUTION
) -> DataFrame:
    """Find each user's approximate top-k businesses, searching once per bucket of similar users.

    Users are bucketed by vector direction, quantised to ``resolution`` steps per dimension.
    """
    model = fit(read_ratings(spark, data_dir))
    index = VectorIndex(model.businesses)
    users = model.users.select("id", "vector")
    recs = approximate_search(index, users, model.settings.rank, k, resolution)
    return _join_model_vectors(_with_recommendations(recs), model)


@frees_intermediates
def recommend_audiences(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Find the users most likely to rate each business highly."""
    model = fit(read_ratings(spark, data_dir))
    audiences = recommendations.recommend_users(model, k).withColumn(
        "audience", format_matches(Side.USER)
    )
    return union_sides(model.users, audiences).select(
        "side", "id", "vector", "audience"
    )


@frees_intermediates
def recommend_popular_named(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Recommend the most liked businesses each registered user hasn't reviewed, top-ranked last."""
    users = read_names(spark, data_dir, Side.USER).toDF("user_id", "user_name")
    businesses = read_names(spark, data_dir, Side.BUSINESS).toDF(
        "business_id", "business_name"
    )
    recs = popular_unrated(users, read_ratings(spark, data_dir), k)
    named_recs = lookup(materialize(recs), {"business_id": businesses}, "left")
    columns = [
        "user_id",
        "pos",
        "user_name",
        "business_id",
        "business_name",
        "n_likers",
    ]
    return named_recs.select(*columns).orderBy("user_id", F.desc("pos"))


@frees_intermediates
def recommend_from_friends(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Recommend businesses to registered users without ratings, using their friends' preferences.

    This is a more personalised cold-start fallback than popularity. The result has one row for
    each such user with a friend who has ratings; ``n_friends`` counts those friends.
    """
    model = fit(read_ratings(spark, data_dir))
    reviewers = read_table(spark, data_dir, "reviewers")
    recs = _with_recommendations(
        recommendations.recommend_by_friends(model, reviewers, k)
    )
    return recs.selectExpr("id AS user_id", "n_friends", "recommendations")


@frees_intermediates
def explain_recommendations(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Identify which of the user's own ratings contributed most to each unseen recommendation."""
    ratings = read_ratings(spark, data_dir)
    model = fit(ratings)
    return strongest_reasons(recommend(model, k, seen=ratings), model, ratings)


@frees_intermediates
def catalogue_exposure(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Report how many users each business is recommended to, alongside its rating count."""
    model = fit(read_ratings(spark, data_dir))
    exposure = recommendations.count_listings(recommend(model, k), model.businesses)
    businesses = exposure.withColumn(
        "reach", F.try_divide("n_listed", F.lit(model.users.count()))
    )
    vectors = union_sides(model.users, businesses)
    return vectors.select("side", "id", "vector", "n_ratings", "n_listed", "reach")


@frees_intermediates
def refresh_recommendation_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Publish recommendations as of ``cutoff``, retrain, and upsert only the rows that changed.

    The result is always a comparison with the recommendations as of ``cutoff``. A rerun retrains
    only if the ratings have changed, and then upserts the changes since the last publish.
    """
    base_dir = resolve_output_dir(spark, out_dir)
    ratings = read_ratings(spark, data_dir)
    table = UpsertTable(
        spark, f"{base_dir}/lists", "id string, list array<string>", ["id"]
    )

    def fit_and_recommend(
        store_name: str, train: DataFrame
    ) -> tuple[str, FactorModel, DataFrame]:
        label = f"ratings-{ratings_fingerprint(train)}"
        model = load_or_fit(
            VersionedStore(spark, f"{base_dir}/{store_name}"), label, train
        )
        return label, model, materialize(_recommend_ids(model))

    (_, old_model, old_recs), (label, new_model, new_recs) = run_concurrently(
        spark,
        lambda: fit_and_recommend("old_model", split_by_delivery(ratings, cutoff)[0]),
        lambda: fit_and_recommend("model", ratings),
    )
    table.write(old_recs, "initial")
    merge_into(table, new_recs, label)
    changes = (
        new_recs.withColumnRenamed("list", "new_list")
        .join(old_recs.selectExpr("id", "list AS old_list"), "id", "left")
        .withColumn("outcome", outcome(F.col("old_list"), F.col("new_list")))
    )

    old_vectors = old_model.vectors().selectExpr("side", "id", "vector AS old_vector")
    comparison = union_sides(changes, new_model.businesses).join(
        old_vectors, ["side", "id"], "left"
    )
    return comparison.select(
        "side", "id", "old_vector", "vector", "old_list", "new_list", "outcome"
    )


def _recommend_ids(model: FactorModel) -> DataFrame:
    return recommend(model).selectExpr("id", "vector", "matches.id AS list")


def _with_recommendations(users: DataFrame) -> DataFrame:
    return users.withColumn("recommendations", format_matches(Side.BUSINESS))


def _join_model_vectors(
    lists: DataFrame, model: FactorModel, *extra_cols: str
) -> DataFrame:
    vectors = union_sides(lists, model.businesses)
    return vectors.select("side", "id", "vector", *extra_cols, "recommendations")
