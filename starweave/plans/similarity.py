"""Similarity jobs for businesses, users and stored embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweave.operators.factorization import fit
from starweave.operators.model import DEFAULT_SEED, union_sides
from starweave.operators.recommendations import (
    TOP_K,
    nearest_by_cosine,
    nearest_by_dot_product,
    format_matches,
)
from starweave.operators.segments import cluster_users
from starweave.operators.shared_fans import businesses_with_shared_fans
from starweave.operators.shared_likes import users_with_shared_likes
from starweave.sides import Side
from starweave.sources.scratch import frees_intermediates
from starweave.sources.tables import read_ratings, read_table


@frees_intermediates
def similar_businesses_by_factors(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Find each business's top-k neighbours by cosine similarity of their factor vectors."""
    model = fit(read_ratings(spark, data_dir))
    neighbours = nearest_by_cosine(model.businesses, k)
    businesses = neighbours.withColumn("neighbours", format_matches(Side.BUSINESS))
    return union_sides(model.users, businesses).select(
        "side", "id", "vector", "neighbours"
    )


@frees_intermediates
def similar_businesses_by_likes(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Find each business's top-k neighbours by overlap in the users who liked them."""
    return businesses_with_shared_fans(read_ratings(spark, data_dir), k)


@frees_intermediates
def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users whose sets of liked businesses have high Jaccard similarity.

    An approximate result would be acceptable, but this one is exact: prefix filtering is cheaper
    here than MinHash, whose buckets are skewed by users who like the most popular business.
    """
    return users_with_shared_likes(read_ratings(spark, data_dir))


@frees_intermediates
def top_dot_products(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Find each stored embedding's exact top-k neighbours by dot product, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings").toDF("id", "vector")
    return nearest_by_dot_product(vectors, k).withColumnRenamed("id", "vec_id")


@frees_intermediates
def segment_users_by_taste(
    spark: SparkSession, data_dir: str, n_segments: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster all users into customer segments by the direction of their factor vectors."""
    model = fit(read_ratings(spark, data_dir))
    users = cluster_users(model.users, model.settings.rank, n_segments, seed)
    return union_sides(users, model.businesses).select(
        "side", "id", "vector", "segment", "centre"
    )
