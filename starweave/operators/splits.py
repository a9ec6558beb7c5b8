"""Deterministic sampling and splitting of reviews.

Assignments are based on a hash of ``review_id``. They need no shuffle, stay stable as the table
grows, and keep duplicates of a review together, which prevents train/test leakage.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.draws import uniform

TRAIN_FRACTION = 0.8
# Hyperparameter tuning uses a 70% training split and fits on three quarters of it.
TUNING_TRAIN_FRACTION = 0.7
TUNING_FIT_FRACTION = 0.525
# Default date on which incremental jobs assume their previous state was built.
DEFAULT_CUTOFF = date(2024, 1, 1)


def sample(reviews: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each review with probability ``fraction``."""
    return reviews.filter(uniform("review_id", seed, "sample") < fraction)


def assign_random_split(weights: Mapping[str, float], seed: int) -> Column:
    """Return a split name for each review, with probability proportional to ``weights``."""
    if len(weights) < 2 or min(weights.values()) <= 0:
        raise ValueError(
            f"a split needs two or more positive weights, not {dict(weights)}"
        )
    random_value = uniform("review_id", seed, "split") * sum(weights.values())
    *names, last = weights
    cases = [
        F.when(random_value < upper, name)
        for name, upper in zip(names, accumulate(weights.values()))
    ]
    return F.coalesce(*cases, F.lit(last))


def is_hash_below(fraction: float) -> Column:
    """Return whether the MD5 of ``review_id`` is in the lowest ``fraction`` of the hash range."""
    return F.md5("review_id") < f"{int(fraction * 16**4):04x}"


def split_by_hash(ratings: DataFrame, *cuts: float) -> list[DataFrame]:
    """Split at ascending cumulative fractions of the MD5 range, which any system can reproduce.

    For example, a cut at 0.8 returns the ratings whose digest is below ``cccc``, and the rest.
    """
    if not cuts or any(low >= high for low, high in pairwise([0, *cuts, 1])):
        raise ValueError(f"cuts must ascend between 0 and 1, not {cuts}")
    below = [is_hash_below(cut) for cut in cuts]
    between = [~lower & upper for lower, upper in pairwise(below)]
    return [ratings.filter(condition) for condition in (below[0], *between, ~below[-1])]


def split_holdout(ratings: DataFrame) -> list[DataFrame]:
    """Return the standard 80/20 train/test split."""
    return split_by_hash(ratings, TRAIN_FRACTION)


def assign_hash_fold(n_folds: int) -> Column:
    """Return each review's fold: the first hex digit of its MD5, modulo ``n_folds``."""
    if not 2 <= n_folds <= 16:
        raise ValueError(f"there must be 2 to 16 folds, not {n_folds}")
    return F.conv(F.substring(F.md5("review_id"), 1, 1), 16, 10).cast("int") % n_folds


def split_by_delivery(ratings: DataFrame, cutoff: date) -> list[DataFrame]:
    """Split ratings into those delivered before ``cutoff`` and those delivered on or after it."""
    is_before_cutoff = F.col("delivered_on") < F.lit(cutoff.isoformat()).cast("date")
    return [ratings.filter(is_before_cutoff), ratings.filter(~is_before_cutoff)]
