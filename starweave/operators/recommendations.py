"""Top-k recommendations from a factor model, and metrics to evaluate them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.concurrency import run_concurrently
from starweave.functions.ratings import is_liked
from starweave.functions.vectors import (
    to_float_vector,
    is_finite_vector,
    norm,
    scale_vector,
)
from starweave.limits import task_count
from starweave.operators.indexing import filter_side
from starweave.operators.model import FactorModel
from starweave.operators.ordering import top_k_per_group
from starweave.operators.search import EXACT_TIES_MARGIN, VectorIndex
from starweave.operators.skew import lookup
from starweave.sides import Side
from starweave.sources.scratch import materialize

TOP_K = 3


def recommend(
    model: FactorModel,
    k: int = TOP_K,
    *,
    users: DataFrame | None = None,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` businesses for each user as ``id, vector, matches``.

    Args:
        users: restrict output to these ``user_id`` values; users not in the model are omitted.
        seen: ``user_id, business_id`` pairs to exclude from the recommendations.
    """
    queries = model.users.select("id", "vector")
    if users is not None:
        queries = queries.join(
            users.selectExpr("user_id AS id").distinct(), "id", "left_semi"
        )
    if seen is not None:
        seen = seen.selectExpr("user_id AS id", "business_id AS match_id")
    return VectorIndex(model.businesses).search(queries, k, seen)


def recommend_users(model: FactorModel, k: int = TOP_K) -> DataFrame:
    """Return each business's top ``k`` users by predicted rating as ``id, vector, matches``."""
    return VectorIndex(model.users).search(model.businesses.select("id", "vector"), k)


def recommend_nearby(
    model: FactorModel, ratings: DataFrame, businesses: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Recommend open businesses in each user's home city as ``id, vector, home_city, matches``.

    The home city is the one where the user has the most ratings, after trimming and lowercasing.
    """
    city = F.lower(F.trim("city")).alias("city")
    locations = businesses.select("business_id", city, "is_open").filter("city != ''")
    ratings_with_city = lookup(
        ratings, {"business_id": locations.select("business_id", "city")}
    )
    home_cities = (
        ratings_with_city.groupBy("user_id", "city")
        .count()
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.expr("min(struct(-count, city)).city AS group"))
    )
    open_locations = locations.filter("is_open = 1").selectExpr(
        "business_id AS id", "city AS group"
    )
    users, catalogue = (model.table(side).select("id", "vector") for side in Side)
    index, queries = run_concurrently(
        ratings.sparkSession,
        lambda: VectorIndex(materialize(catalogue.join(open_locations, "id"))),
        lambda: materialize(users.join(home_cities, "id", "left")),
    )
    return index.search(queries, k).withColumnRenamed("group", "home_city")


def recommend_by_friends(
    model: FactorModel, users: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return ``id, n_friends, vector, matches`` for each ``user_id, friends`` not in the model.

    Each user's vector is imputed as the mean over their distinct friends in the model, so a score
    is the mean of those friends' predicted ratings. Users with no such friend are omitted.
    """
    cold_users = users.selectExpr("user_id AS id", "friends").join(
        model.users, "id", "left_anti"
    )
    edges = materialize(
        cold_users.selectExpr("id", "explode(array_distinct(friends)) AS friend")
    )
    friends = lookup(
        edges, {"friend": model.users.selectExpr("id AS friend", "vector")}
    )
    mean = F.array(*[F.avg(F.col("vector")[dim]) for dim in range(model.settings.rank)])
    imputed = friends.groupBy("id").agg(
        F.count("*").alias("n_friends"), mean.alias("vector")
    )
    return VectorIndex(model.businesses).search(imputed, k)


def nearest_by_cosine(vectors: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each row's ``k`` nearest neighbours by cosine similarity as ``id, vector, matches``.

    Cosine similarity is undefined for a zero vector, so it has no matches and is never matched.
    """
    with_norm = vectors.select(
        "id", F.col("vector").alias("own"), norm(F.col("vector")).alias("n")
    )
    inverse_norm = F.coalesce(F.try_divide(F.lit(1.0), "n"), F.lit(0.0))
    normalized = with_norm.withColumn(
        "vector", scale_vector(F.col("own"), inverse_norm)
    )
    results = VectorIndex(normalized.filter("n > 0")).search(normalized, k + 1)
    matches = _top_matches_excluding_self(F.when(F.col("n") > 0, k).otherwise(0))
    return results.select("id", F.col("own").alias("vector"), matches.alias("matches"))


def nearest_by_dot_product(vectors: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each row's top ``k`` neighbours by dot product as ``id, pos, match_id, score``.

    Only vectors of the same dimension are compared, and ties are broken by id. Rows whose vector is
    null, empty or not finite are ignored.
    """
    valid = vectors.filter(is_finite_vector(F.col("vector"))).withColumn(
        "group", F.size("vector")
    )
    # Among duplicate vectors only the lowest ids win ties. Keep k + 1, as one may be the query.
    hashed = valid.withColumn("digest", F.sha2(F.col("vector").cast("string"), 256))
    catalogue = materialize(
        top_k_per_group(hashed, ["digest"], ["id"], k + 1).drop("digest")
    )
    queries = valid.repartition(task_count(valid), "id")
    results = VectorIndex(catalogue).search(queries, k + 1, margin=EXACT_TIES_MARGIN)
    neighbours = results.select(
        "id", _top_matches_excluding_self(F.lit(k)).alias("matches")
    )
    return explode_matches(neighbours).drop("match_vector")


def explode_matches(recs: DataFrame) -> DataFrame:
    """Explode ``matches`` into ``pos`` (1-based), ``match_id``, ``score`` and ``match_vector``."""
    other_cols = recs.drop("matches").columns
    return recs.select(
        *other_cols, F.posexplode("matches").alias("place", "match")
    ).selectExpr(
        *other_cols,
        "place + 1 AS pos",
        "match.id AS match_id",
        "match.score AS score",
        "match.vector AS match_vector",
    )


def named_recommendations(
    recs: DataFrame, dictionary: DataFrame, names: Mapping[Side, DataFrame]
) -> DataFrame:
    """Return one row per recommendation, with user and business indices, names and vectors.

    Users and businesses without a name are retained. Recommendations tend to be skewed towards a
    few businesses, so the distinct businesses are enriched first and then used as a lookup table.
    """

    def with_index_and_name(df: DataFrame, side: Side) -> DataFrame:
        indices = filter_side(dictionary, side).selectExpr(
            f"id {side.key}", f"id_no {side.number}"
        )
        side_names = names[side].selectExpr(side.key, f"name AS {side.value}_name")
        return df.join(indices, side.key).join(side_names, side.key, "left")

    recommended_ids = recs.select(F.explode("matches.id").alias("business_id"))
    businesses = materialize(
        with_index_and_name(recommended_ids.distinct(), Side.BUSINESS)
    )
    users = recs.selectExpr("id AS user_id", "vector AS user_vector", "matches")
    renames = {"match_id": "business_id", "match_vector": "business_vector"}
    matches = explode_matches(with_index_and_name(users, Side.USER)).withColumnsRenamed(
        renames
    )
    return lookup(matches, {"business_id": businesses}, like=recommended_ids).select(
        *(
            "user_no",
            "pos",
            "user_id",
            "user_name",
            "business_no",
            "business_id",
            "business_name",
        ),
        F.col("score").cast("float"),
        to_float_vector("user_vector"),
        to_float_vector("business_vector"),
    )


def format_matches(side: Side) -> Column:
    """Format ``matches`` for output as structs of the ``side`` id and a single-precision score."""
    return F.expr(
        f"transform(matches, m -> struct(m.id AS {side.key}, float(m.score) AS score))"
    )


def count_listings(recs: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add ``n_listed``, the number of recommendation lists that contain each business."""
    counts = recs.select(F.explode("matches.id").alias("id")).groupBy("id").count()
    with_counts = businesses.join(counts, "id", "left").withColumnRenamed(
        "count", "n_listed"
    )
    return with_counts.fillna(0, "n_listed")


def retrieval_hits(
    model: FactorModel, train: DataFrame, test: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the user table with ``n_liked``, ``hits`` and ``recall`` over the full catalogue.

    ``n_liked`` counts the businesses in the model that a user liked in ``test`` and had not rated
    in ``train``; ``hits`` counts how many of those are among their top ``k`` unrated businesses.
    """
    join_keys = ["user_id", "business_id"]
    new_likes = test.filter(is_liked()).select(*join_keys).distinct()
    new_likes = new_likes.join(
        train.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    known_businesses = {"business_id": model.businesses.selectExpr("id AS business_id")}
    relevant = materialize(lookup(new_likes, known_businesses, "left_semi", like=test))

    recs = recommend(model, k, users=relevant, seen=train)
    top_k = recs.selectExpr(
        "id AS user_id", "explode(matches.id) AS business_id", "true AS hit"
    )
    per_user = relevant.join(top_k, join_keys, "left").groupBy(
        F.col("user_id").alias("id")
    )
    counts = per_user.agg(
        F.count("*").alias("n_liked"), F.count("hit").cast("int").alias("hits")
    )
    users = model.users.join(counts, "id", "left").fillna(0, ["n_liked", "hits"])
    return users.withColumn("recall", F.try_divide("hits", "n_liked"))


def _top_matches_excluding_self(limit: Column) -> Column:
    """Return the first ``limit`` matches, excluding the row itself."""
    return F.slice(
        F.filter("matches", lambda match: match["id"] != F.col("id")), 1, limit
    )
