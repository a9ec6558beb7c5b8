"""Data quality checks and profiling of reviews, run before training."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.ratings import (
    activity_bucket,
    is_valid_rating,
    is_valid_stars,
    unpivot_sides,
)
from starweave.operators.baselines import with_training_means
from starweave.operators.matrix import aggregate_cells
from starweave.sides import Side
from starweave.sources.scratch import materialize

# Sketches of 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14
_COLD_START_STATUSES = ["scored", "cold_user", "cold_business", "cold_both"]


def review_validation_rules() -> dict[str, Column]:
    """Return the named conditions that make a review invalid as a rating."""
    return {
        "null_user": F.isnull("user_id"),
        "null_business": F.isnull("business_id"),
        "bad_stars": ~is_valid_stars(F.col("stars")),
    }


def find_invalid_reviews(reviews: DataFrame) -> DataFrame:
    """Return invalid reviews, with the names of the violated rules in ``faults``."""
    errors = [
        F.when(condition, name) for name, condition in review_validation_rules().items()
    ]
    return reviews.filter(~is_valid_rating()).withColumn(
        "faults", F.array_compact(F.array(*errors))
    )


def check_reviews(
    reviews: DataFrame, dimensions: Mapping[Side, DataFrame]
) -> DataFrame:
    """Run the data quality checks and return ``check_name, n_rows``.

    Counts rule violations, duplicates, repeat reviews, and ratings whose ids are missing from
    ``dimensions``.
    """
    distinct = reviews.groupBy("review_id", "user_id", "business_id", "stars").count()
    conditions = {
        "total": F.lit(True),
        **review_validation_rules(),
        "usable": is_valid_rating(),
    }
    counters = {
        name: F.sum(F.when(cond, F.col("count"))) for name, cond in conditions.items()
    }
    counters["copies"] = F.sum(F.col("count") - 1)
    counters["repeat_reviews"] = F.greatest(F.count_if(is_valid_rating()) - 1, F.lit(0))
    pairs = distinct.groupBy("user_id", "business_id")
    pairs = materialize(
        pairs.agg(*[count.alias(name) for name, count in counters.items()])
    )

    totals = pairs.agg(*[F.sum(name).alias(name) for name in counters])
    checks = totals.unpivot([], list(counters), "check_name", "n_rows")
    for side, dimension in dimensions.items():
        rating_counts = pairs.groupBy(side.key).agg(F.sum("usable").alias("n_rows"))
        unmatched = rating_counts.join(dimension, side.key, "left_anti")
        checks = checks.union(
            unmatched.agg(F.lit(f"unknown_{side.value}"), F.sum("n_rows"))
        )
    return checks.fillna(0, "n_rows")


def matrix_profile(ratings: DataFrame) -> DataFrame:
    """Return id counts and rating statistics for each side and power-of-two activity bucket."""
    cells = aggregate_cells(ratings).select(unpivot_sides("id"), "n", "total")
    id_stats = cells.groupBy("side", "id").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("pairs"),
        F.sum("total").alias("total"),
    )
    return id_stats.groupBy("side", activity_bucket("n").alias("band")).agg(
        F.count("*").alias("n_ids"),
        F.sum("n").alias("n_ratings"),
        F.sum("pairs").alias("n_pairs"),
        F.max("n").alias("max_ratings"),
        (F.sum("total") / F.sum("n")).alias("mean_stars"),
    )


def matrix_growth(ratings: DataFrame) -> DataFrame:
    """Return the cumulative size of the rating matrix at the end of each delivery month.

    Distinct counts are estimated with HyperLogLog sketches, so each task shuffles only one row per
    month and the cumulative window runs over the monthly aggregates alone.
    """
    keys_by_metric = {
        "n_users": ["user_id"],
        "n_businesses": ["business_id"],
        "n_pairs": ["user_id", "business_id"],
    }
    # Hash first so that empty ids are counted; the sketch would otherwise skip them.
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*keys), _SKETCH_BITS).alias(name)
        for name, keys in keys_by_metric.items()
    ]
    by_month = ratings.groupBy(F.trunc("delivered_on", "month").alias("month_start"))
    window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return by_month.agg(F.count("*").alias("n_ratings"), *sketches).select(
        "month_start",
        F.sum("n_ratings").over(window).alias("n_ratings"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(c).over(window)).alias(c)
            for c in keys_by_metric
        ],
    )


def cold_start_counts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Summarize the test ratings, with one row per cold-start status."""
    statuses = F.lit(_COLD_START_STATUSES)
    status_index = F.expr(
        "int(user_mean_stars IS NULL) + 2 * int(business_mean_stars IS NULL)"
    )
    test_with_means = with_training_means(test, train, keep_cold=True)
    counts = test_with_means.groupBy(statuses[status_index].alias("status")).agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.avg("stars").alias("mean_stars"),
    )
    all_statuses = test.sparkSession.range(1).select(
        F.explode(statuses).alias("status")
    )
    report = all_statuses.join(counts, "status", "left")
    return report.fillna(0, ["n_ratings", "n_users", "n_businesses"])
