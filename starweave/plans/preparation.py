"""Data preparation jobs: sampling, splitting, id indexing, name lookups and ground truth."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.operators.indexing import (
    StoredDictionary,
    build_dictionary,
    split_dictionary,
    with_id_indices,
)
from starweave.operators.model import DEFAULT_SEED
from starweave.operators.popularity import rated_and_liked_sets
from starweave.operators.splits import (
    DEFAULT_CUTOFF,
    TRAIN_FRACTION,
    TUNING_FIT_FRACTION,
    TUNING_TRAIN_FRACTION,
    sample,
    assign_random_split,
    split_by_delivery,
)
from starweave.sides import Side
from starweave.sources.scratch import frees_intermediates, resolve_output_dir
from starweave.sources.store import VersionedStore
from starweave.sources.tables import read_names, read_ratings, read_table

_REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars")


def sample_reviews_half(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Take a reproducible 50% sample of all reviews, valid or not, for cheaper trial runs."""
    return sample(read_table(spark, data_dir, "reviews"), 0.5, seed).select(
        *_REVIEW_COLUMNS
    )


def split_train_test(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly set each rating's ``subset`` to ``train`` (80%) or ``test`` (20%)."""
    subset = assign_random_split(
        {"train": TRAIN_FRACTION, "test": 1 - TRAIN_FRACTION}, seed
    )
    return read_ratings(spark, data_dir).select(
        *_REVIEW_COLUMNS, subset.alias("subset")
    )


def split_train_validation_test(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign 30% of the ratings to ``test`` and 25% of the remainder to ``validation``."""
    weights = {
        "train": TUNING_FIT_FRACTION,
        "validation": TUNING_TRAIN_FRACTION - TUNING_FIT_FRACTION,
        "test": 1 - TUNING_TRAIN_FRACTION,
    }
    subset = assign_random_split(weights, seed)
    return read_ratings(spark, data_dir).select(
        *_REVIEW_COLUMNS, subset.alias("subset")
    )


@frees_intermediates
def index_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dictionaries of zero-based user and business indices, most ratings first."""
    tables = {"dictionary": build_dictionary(read_ratings(spark, data_dir))}
    return (
        VersionedStore(spark, resolve_output_dir(spark, out_dir))
        .commit(tables)
        .table("dictionary")
    )


@frees_intermediates
def index_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user index and business index to every rating."""
    ratings = read_ratings(spark, data_dir).select("user_id", "business_id", "stars")
    indexed = with_id_indices(ratings, split_dictionary(build_dictionary(ratings)))
    return indexed.select(*ratings.columns, "user_no", "business_no")


@frees_intermediates
def extend_id_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Store the dictionaries as of ``cutoff``, then append later ids, preserving existing indices.

    A rerun adds the ids from any reviews that have landed since the last run.
    """
    earlier, later = split_by_delivery(read_ratings(spark, data_dir), cutoff)
    dictionary = StoredDictionary(spark, resolve_output_dir(spark, out_dir))
    dictionary.extend(earlier, f"before-{cutoff}")
    dictionary.extend(later, f"from-{cutoff}")
    is_new = F.col("batch") == f"from-{cutoff}"
    return dictionary.read().select("side", "id", "id_no", is_new.alias("is_new"))


@frees_intermediates
def numbered_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the display name of every indexed user and business that has a record."""
    users, businesses = (
        read_names(spark, data_dir, side)
        .toDF("id", "name")
        .withColumn("side", F.lit(side.value))
        for side in Side
    )
    dictionary = build_dictionary(read_ratings(spark, data_dir))
    with_names = dictionary.join(users.unionByName(businesses), ["side", "id"])
    return with_names.select("side", "id_no", "id", "name")


def target_users(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Select the most active users for spot-checking recommendations."""
    sort_keys = [F.desc("n_ratings"), "user_id"]
    counts = (
        read_ratings(spark, data_dir)
        .groupBy("user_id")
        .agg(F.count("*").alias("n_ratings"))
    )
    top_users = counts.orderBy(*sort_keys).limit(count)
    top_users = top_users.withColumn(
        "user_no", F.row_number().over(Window.orderBy(*sort_keys)) - 1
    )
    names = read_names(spark, data_dir, Side.USER).toDF("user_id", "user_name")
    top_user_names = names.join(F.broadcast(top_users), "user_id", "left_semi")
    with_names = top_users.join(top_user_names, "user_id", "left")
    return with_names.select("user_no", "user_id", "n_ratings", "user_name")


def liked_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rated and liked businesses as ground truth for ranking metrics."""
    return rated_and_liked_sets(read_ratings(spark, data_dir))
