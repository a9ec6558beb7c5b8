"""Test sampling, dataset splits and ID indexing."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starweave.operators import indexing, splits
from starweave.plans import preparation
from starweave.sources.tables import read_ratings
from tests import checks
from tests.runs import parametrize_runs
from tests.sites import read_rows

SPLIT_FRACTIONS = {
    preparation.split_train_test: {"train": 0.8, "test": 0.2},
    preparation.split_train_validation_test: {
        "train": 0.525,
        "validation": 0.175,
        "test": 0.3,
    },
}


def assert_unbiased_sample(sample, population, fraction):
    """Assert that the sampling fraction holds overall and per user, business, rating and date.

    Rows that share a review ID must be sampled together.
    """
    rows_per_review = checks.count_by_key(population, "review_id")
    assert checks.count_by_key(sample, "review_id").items() <= rows_per_review.items()
    sampled_ids = {row["review_id"] for row in sample}
    reviews = {row["review_id"]: row for row in population}.values()
    keys = ("user_id", "business_id", "stars", "delivered_on")
    groups = [
        group for key in keys for group in checks.group_by_key(reviews, key).values()
    ]
    for group in [reviews, *groups]:
        n_sampled = sum(review["review_id"] in sampled_ids for review in group)
        assert abs(n_sampled - fraction * len(group)) <= 2.5 * len(group) ** 0.5


@parametrize_runs(preparation.sample_reviews_half)
def test_half_sample_of_reviews_is_unbiased(run):
    assert_unbiased_sample(run.rows, read_rows(run.site, "reviews"), 0.5)


@parametrize_runs(*SPLIT_FRACTIONS)
def test_split_is_unbiased_and_preserves_all_rows(run):
    ratings = checks.read_valid_ratings(run.site)
    fields = run.columns[:-1]
    assert Counter(row[:-1] for row in run.rows) == Counter(
        tuple(rating[name] for name in fields) for rating in ratings
    )
    for subset, fraction in SPLIT_FRACTIONS[run.job].items():
        assert_unbiased_sample(
            [row for row in run.rows if row.subset == subset], ratings, fraction
        )


def test_sample_depends_on_seed_not_partitioning(spark, odd_site):
    ratings_df = read_ratings(spark, odd_site)

    def sample_ids(df, seed):
        return sorted(row.review_id for row in splits.sample(df, 0.5, seed).collect())

    assert (
        sample_ids(ratings_df, 1)
        == sample_ids(ratings_df.repartition(7), 1)
        != sample_ids(ratings_df, 2)
    )


def test_splitting_sample_with_same_seed_is_unbiased(spark, sample_site):
    sample_df = splits.sample(read_ratings(spark, sample_site), 0.5, seed=1)
    rows = sample_df.withColumn(
        "subset", splits.assign_random_split({"a": 1, "b": 1}, seed=1)
    ).collect()
    assert_unbiased_sample([row for row in rows if row.subset == "a"], rows, 0.5)


@pytest.mark.parametrize("cuts", [(), (0.0,), (0.7, 0.5), (1.0,)])
def test_rejects_invalid_split_boundaries(spark, odd_site, cuts):
    with pytest.raises(ValueError, match="ascend"):
        splits.split_by_hash(read_ratings(spark, odd_site), *cuts)


def test_id_indexing_raises_on_int32_overflow(spark):
    columns = ["side", "id", "n_ratings"]
    counts_df = spark.createDataFrame([("user", "a", 2), ("user", "b", 1)], columns)
    indexed_df = indexing.assign_id_indices(counts_df, {"user": indexing.MAX_ID_NO - 1})
    assert indexed_df.agg(F.max("id_no")).first()[0] == indexing.MAX_ID_NO
    with pytest.raises(Exception, match="too many user ids for 32-bit numbers"):
        indexing.assign_id_indices(counts_df, {"user": indexing.MAX_ID_NO}).collect()


@parametrize_runs(preparation.extend_id_index, on=["odd"])
def test_extending_dictionary_is_idempotent(spark, run):
    dictionary = indexing.StoredDictionary(spark, run.out_dir)
    dictionary.extend(read_ratings(spark, run.site), "again")
    stored = dictionary.read().drop("batch").collect()
    checks.assert_same_rows(stored, [row[:3] for row in run.rows])
