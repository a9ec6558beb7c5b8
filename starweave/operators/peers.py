"""Impute vectors for unrated businesses from rated businesses that share a category.

Businesses are aggregated by distinct category set. The sum over all businesses that share any
category with a set is then derived from its subset sums by inclusion-exclusion, so even a category
covering a third of all businesses causes no join explosion. Only sets with too many subsets fall
back to a join on individual categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators.model import FactorModel
from starweave.operators.skew import lookup
from starweave.sources.scratch import materialize

MAX_SUBSET_CATEGORIES = 8


def impute_cold_start_vectors(businesses: DataFrame, model: FactorModel) -> DataFrame:
    """Return ``id, source, n_peers, vector`` for each ``business_id, categories`` not in the model.

    The vector is the mean of its ``peers`` (rated businesses that share a category), falling back
    to the ``overall`` mean of all rated businesses.
    """
    sum_cols = [f"sum_{dim}" for dim in range(model.settings.rank)]
    categories = (
        "array_remove(transform(split(categories, ','), x -> lower(trim(x))), '')"
    )
    categorized = businesses.selectExpr(
        "business_id AS id",
        f"coalesce(sort_array(array_distinct({categories})), array()) AS trades",
    )
    unrated = materialize(categorized.join(model.businesses, "id", "left_anti"))
    rated = model.businesses.selectExpr(
        "id",
        "1L AS n_peers",
        *(f"vector[{dim}] AS {name}" for dim, name in enumerate(sum_cols)),
    )
    rated_sums = materialize(
        _sum_by_key(categorized.join(rated, "id").drop("id"), "trades")
    )
    peer_sums = _sum_over_peers(
        materialize(unrated.select("trades").distinct()), rated_sums
    )

    global_mean = list(rated.agg(*map(F.avg, sum_cols)).first())
    fallback = F.lit(None if None in global_mean else global_mean)
    has_peers = F.col("n_peers") > 0
    peer_mean = F.array(*(F.col(name) / F.col("n_peers") for name in sum_cols))
    return lookup(unrated, {"trades": materialize(peer_sums)}, "left").select(
        "id",
        F.when(has_peers, "peers").otherwise("overall").alias("source"),
        F.coalesce("n_peers", F.lit(0)).alias("n_peers"),
        F.when(has_peers, peer_mean).otherwise(fallback).alias("vector"),
    )


def _sum_over_peers(target_sets: DataFrame, rated_sums: DataFrame) -> DataFrame:
    """For each target category set (``trades``), total the ``rated_sums`` rows that overlap it."""
    sum_cols = rated_sums.drop("trades").columns
    is_small = F.size("trades") <= MAX_SUBSET_CATEGORIES
    small_sets = target_sets.filter(is_small)
    large_sets = target_sets.filter(~is_small)
    by_subset = _sum_by_key(
        rated_sums.filter(is_small).select(_explode_subsets(), *sum_cols), "subset"
    )
    terms = lookup(
        small_sets.select("trades", _explode_subsets()),
        {"subset": materialize(by_subset)},
    )
    sign = F.size("subset") % 2 * 2 - 1
    partial_sums = terms.select(
        "trades", *((sign * F.col(name)).alias(name) for name in sum_cols)
    )

    for targets, peers in (
        (large_sets, rated_sums),
        (small_sets, rated_sums.filter(~is_small)),
    ):
        by_category = peers.selectExpr(
            "explode(trades) AS trade", "trades AS other", *sum_cols
        )
        joined = lookup(
            targets.withColumn("trade", F.explode("trades")),
            {"trade": materialize(by_category)},
        )
        deduplicated = joined.filter(
            "trade = array_min(array_intersect(trades, other))"
        )
        partial_sums = partial_sums.union(deduplicated.select("trades", *sum_cols))
    return _sum_by_key(partial_sums, "trades")


def _explode_subsets() -> Column:
    subset = "filter(trades, (trade, place) -> getbit(mask, place) = 1)"
    masks = "sequence(shiftleft(1, size(trades)) - 1, 0, -1)"
    return F.expr(
        f"explode(transform(array_remove({masks}, 0), mask -> {subset})) AS subset"
    )


def _sum_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in df.drop(key).columns)
    )
