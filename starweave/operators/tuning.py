"""Hyperparameter tuning, cross-validation, backtesting and seed stability analysis.

All models in an experiment are fitted together, so a parameter grid, a set of folds or a range of
years needs the same number of scans over the ratings as a single fit.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.concurrency import run_concurrently
from starweave.operators.factorization import fit
from starweave.operators.families import (
    VARIANT,
    ModelFamily,
    can_fit_together,
    fit_family,
)
from starweave.operators.metrics import rmse
from starweave.operators.model import FactorModel, Settings
from starweave.operators.search import VectorIndex
from starweave.operators.skew import materialize_if_large
from starweave.operators.splits import (
    TUNING_FIT_FRACTION,
    TUNING_TRAIN_FRACTION,
    is_hash_below,
    assign_hash_fold,
    split_by_hash,
)
from starweave.sides import Side
from starweave.sources.store import Draft

logger = logging.getLogger(__name__)

# Errors are rounded to this many decimals before comparison. Ties go to the earlier candidate.
ERROR_DECIMALS = 6

_RATING_COLUMNS = ("user_id", "business_id", "stars")


@dataclass(frozen=True)
class ErrorMetrics:
    """Number of held-out ratings scored by a model and their RMSE (``None`` if there are none)."""

    n_scored: int = 0
    rmse: float | None = None


def build_param_grid(base: Settings, **params: Sequence) -> list[Settings]:
    """Return a copy of ``base`` per parameter combination. The first parameter varies slowest."""
    return [
        replace(base, **dict(zip(params, values)))
        for values in product(*params.values())
    ]


def build_default_grid(seed: int = Settings.seed) -> list[Settings]:
    """Return the eight nonnegative, single-iteration configs searched by the tuning job."""
    base = Settings(nonnegative=True, seed=seed)
    return build_param_grid(base, rank=(1, 2), reg=(0.01, 0.02), alpha=(1.0, 2.0))


def find_best_index(errors: Sequence[float | None]) -> int:
    """Return the index of the lowest error, treating ``None`` as infinity."""
    rounded = [
        float("inf") if error is None else round(error, ERROR_DECIMALS)
        for error in errors
    ]
    return rounded.index(min(rounded))


def compute_error_metrics(predictions: DataFrame) -> ErrorMetrics:
    """Compute the row count and RMSE of a single model's predictions."""
    return ErrorMetrics(*predictions.agg(F.count("*"), rmse()).first())


def evaluate_candidates(
    train: DataFrame, validation: DataFrame, candidates: Sequence[Settings]
) -> list[ErrorMetrics]:
    """Return validation metrics for each candidate. Equivalent configs are fitted only once."""
    batches: dict[object, list[Settings]] = defaultdict(list)
    for settings in dict.fromkeys(candidate.effective() for candidate in candidates):
        batch_key = (settings.sweeps, settings.nonnegative)
        batches[batch_key if can_fit_together([settings]) else settings].append(
            settings
        )

    errors: dict[Settings, ErrorMetrics] = {}
    for batch in batches.values():
        if len(batch) == 1:
            errors[batch[0]] = compute_error_metrics(
                fit(train, batch[0]).predict(validation)
            )
        else:
            predictions = fit_family(train, batch).predict(validation, like=validation)
            errors.update(zip(batch, _evaluate_variants(predictions, len(batch))))
    return [errors[candidate.effective()] for candidate in candidates]


@dataclass(frozen=True)
class GridSearchResult:
    """Result of :func:`search_grid`. ``test`` is held out from training and model selection."""

    candidates: Sequence[Settings]
    errors: Sequence[ErrorMetrics]
    best: int
    model: FactorModel
    test: DataFrame

    def report(self) -> list[dict[str, object]]:
        """Return one record of hyperparameters and validation metrics per candidate."""
        return [
            {
                "n_factors": settings.rank,
                "reg": settings.reg,
                "alpha": settings.alpha,
                "n_validated": error.n_scored,
                "validation_rmse": error.rmse,
                "is_best": index == self.best,
            }
            for index, (settings, error) in enumerate(zip(self.candidates, self.errors))
        ]


def search_grid(
    ratings: DataFrame, candidates: Sequence[Settings], draft: Draft | None = None
) -> GridSearchResult:
    """Split 70/30 into train and test, validate on 25% of train, then refit the best on train."""
    train, test = split_by_hash(
        ratings.select("review_id", *_RATING_COLUMNS), TUNING_TRAIN_FRACTION
    )
    train = materialize_if_large(
        train.select(*_RATING_COLUMNS, is_hash_below(TUNING_FIT_FRACTION).alias("fits"))
    )
    errors = evaluate_candidates(
        train.filter("fits"), train.filter("NOT fits"), candidates
    )
    best_index = find_best_index([error.rmse for error in errors])
    result = GridSearchResult(
        candidates, errors, best_index, fit(train, candidates[best_index], draft), test
    )
    for record in result.report():
        logger.info("grid point: %s", record)
    return result


def cross_validate(
    ratings: DataFrame, candidates: Sequence[Settings], n_folds: int
) -> list[list[ErrorMetrics]]:
    """Run k-fold cross-validation and return per-fold metrics for each candidate."""
    with_folds = ratings.withColumn("part", assign_hash_fold(n_folds))
    variants = [candidate for candidate in candidates for _ in range(n_folds)]
    is_validation = F.col("part") == F.col(VARIANT) % n_folds
    errors = _fit_and_evaluate(
        with_folds, variants, trains_on=~is_validation, tests_on=is_validation
    )
    return [errors[start : start + n_folds] for start in range(0, len(errors), n_folds)]


def mean_error(errors: Sequence[ErrorMetrics]) -> float | None:
    """Return the mean RMSE, ignoring missing values, or ``None`` if all are missing."""
    rmse_values = [error.rmse for error in errors if error.rmse is not None]
    return fmean(rmse_values) if rmse_values else None


def backtest_by_year(ratings: DataFrame, settings: Settings) -> list[dict[str, object]]:
    """For each year with ratings, evaluate a model trained on all earlier years."""
    with_year = ratings.filter("reviewed_at IS NOT NULL").withColumn(
        "part", F.year("reviewed_at")
    )
    counts = dict(sorted(with_year.groupBy("part").count().collect()))
    if not counts:
        return []
    test_year = F.lit(list(counts))[F.col(VARIANT)]
    review_year = F.col("part")
    errors = _fit_and_evaluate(
        with_year,
        [settings] * len(counts),
        review_year < test_year,
        review_year == test_year,
    )
    return [
        {
            "test_year": year,
            "n_train": sum(
                count for train_year, count in counts.items() if train_year < year
            ),
            "n_test": counts[year],
            "n_scored": error.n_scored,
            "rmse": error.rmse,
        }
        for year, error in zip(counts, errors)
    ]


def compare_seeds(
    train: DataFrame, test: DataFrame, settings: Settings, seeds: Sequence[int], k: int
) -> list[dict[str, object]]:
    """Return each seed's test error and top-k agreement with the other seeds.

    ``list_overlap`` is the mean fraction of a user's top-k list also recommended by another seed.
    ``same_best_share`` is the rate at which another seed ranks the same business first.
    """
    if len(seeds) < 2:
        raise ValueError("comparing seeds takes at least two")
    models = fit_family(train, build_param_grid(settings, seed=seeds))
    errors, agreement = run_concurrently(
        train.sparkSession,
        lambda: _evaluate_variants(models.predict(test), len(seeds)),
        lambda: {
            row.group: row.asDict()
            for row in _compute_list_agreement(models, k).collect()
        },
    )
    return [
        {
            "seed": seed,
            "n_scored": error.n_scored,
            "test_rmse": error.rmse,
            "n_users": 0,
        }
        | agreement.get(index, {})
        for index, (seed, error) in enumerate(zip(seeds, errors))
    ]


def _compute_list_agreement(models: ModelFamily, k: int) -> DataFrame:
    users, businesses = (
        models.vectors(side).withColumnRenamed(VARIANT, "group") for side in Side
    )
    top_k_lists = (
        VectorIndex(businesses)
        .search(users, k)
        .selectExpr("id", "group", "matches.id AS list")
    )
    with_all_lists = top_k_lists.withColumn(
        "lists", F.collect_list("list").over(Window.partitionBy("id"))
    )
    overlap_expr = "size(filter(flatten(lists), id -> array_contains(list, id)))"
    top_match_expr = "size(filter(lists, other -> other[0] = list[0]))"
    return with_all_lists.groupBy("group").agg(
        F.expr(
            f"avg(({overlap_expr} / size(list) - 1) / (size(lists) - 1)) AS list_overlap"
        ),
        F.expr(f"avg(({top_match_expr} - 1) / (size(lists) - 1)) AS same_best_share"),
        F.expr("count(*) AS n_users"),
    )


def _fit_and_evaluate(
    ratings: DataFrame,
    variants: Sequence[Settings],
    trains_on: Column,
    tests_on: Column,
) -> list[ErrorMetrics]:
    ratings = ratings.select(*_RATING_COLUMNS, "part")
    predictions = (
        fit_family(ratings, variants, trains_on).predict(ratings).filter(tests_on)
    )
    return _evaluate_variants(predictions, len(variants))


def _evaluate_variants(predictions: DataFrame, n_variants: int) -> list[ErrorMetrics]:
    rows = predictions.groupBy(VARIANT).agg(F.count("*"), rmse()).collect()
    errors = {variant: ErrorMetrics(count, error) for variant, count, error in rows}
    return [errors.get(variant, ErrorMetrics()) for variant in range(n_variants)]
