"""Multi-model experiments for hyperparameter tuning and stability analysis."""

from __future__ import annotations

from statistics import fmean, stdev

from pyspark.sql import DataFrame, SparkSession

from starweave.operators import tuning
from starweave.operators.convergence import errors_by_sweep
from starweave.operators.model import DEFAULT_SEED, RANK_ONE, Settings
from starweave.operators.recommendations import TOP_K
from starweave.operators.splits import split_holdout
from starweave.sources.reports import build_report_table
from starweave.sources.scratch import frees_intermediates, resolve_output_dir
from starweave.sources.store import VersionedStore
from starweave.sources.tables import read_ratings


@frees_intermediates
def tune_model_grid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report validation error for the eight grid points, then refit, test and save the best one."""
    draft = VersionedStore(spark, resolve_output_dir(spark, out_dir)).draft("model")
    result = tuning.search_grid(
        read_ratings(spark, data_dir), tuning.build_default_grid(seed), draft
    )
    test_error = tuning.compute_error_metrics(result.model.predict(result.test))
    test_metrics = {"n_tested": test_error.n_scored, "test_rmse": test_error.rmse}
    result.model.commit(draft, grid=result.report(), **test_metrics)
    return build_report_table(
        spark,
        [record | test_metrics for record in result.report()],
        "n_factors int, reg double, alpha double, n_validated bigint, validation_rmse double, "
        "is_best boolean, n_tested bigint, test_rmse double",
    )


@frees_intermediates
def cross_validate_grid(
    spark: SparkSession, data_dir: str, n_folds: int = 4
) -> DataFrame:
    """Cross-validate rank and regularization, using an initialization any engine can reproduce."""
    base = Settings(nonnegative=True, start="digest")
    candidates = tuning.build_param_grid(base, rank=(1, 2), reg=(0.01, 0.02))
    errors = tuning.cross_validate(read_ratings(spark, data_dir), candidates, n_folds)
    mean_errors = [tuning.mean_error(fold_errors) for fold_errors in errors]
    records = [
        {
            "n_factors": settings.rank,
            "reg": settings.reg,
            "fold": fold,
            "n_scored": error.n_scored,
            "rmse": error.rmse,
            "mean_rmse": mean_errors[index],
            "is_best": index == tuning.find_best_index(mean_errors),
        }
        for index, settings in enumerate(candidates)
        for fold, error in enumerate(errors[index])
    ]
    return build_report_table(
        spark,
        records,
        "n_factors int, reg double, fold int, n_scored bigint, rmse double, mean_rmse double, "
        "is_best boolean",
    )


@frees_intermediates
def learning_curve(spark: SparkSession, data_dir: str, sweeps: int = 10) -> DataFrame:
    """Report loss, training error and test error per ALS iteration to detect overfitting."""
    train, test = split_holdout(read_ratings(spark, data_dir))
    return errors_by_sweep(
        train, test, Settings(sweeps=sweeps, start="digest")
    ).orderBy("sweep")


@frees_intermediates
def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rank-one model on each year, training on all earlier years."""
    return build_report_table(
        spark,
        tuning.backtest_by_year(read_ratings(spark, data_dir), RANK_ONE),
        "test_year int, n_train bigint, n_test bigint, n_scored bigint, rmse double",
    )


@frees_intermediates
def seed_stability(spark: SparkSession, data_dir: str, n_seeds: int = 5) -> DataFrame:
    """Refit the default model with several seeds and report how errors and recommendations vary.

    Returns one row per seed. ``mean_rmse`` and ``rmse_stddev`` cover all seeds. ``list_overlap``
    and ``same_best_share`` measure top-3 agreement with the other seeds (1.0 is full agreement).
    """
    train, test = split_holdout(read_ratings(spark, data_dir))
    seeds = range(DEFAULT_SEED, DEFAULT_SEED + n_seeds)
    records = tuning.compare_seeds(train, test, Settings(), seeds, TOP_K)
    errors = [record["test_rmse"] for record in records if record["n_scored"]]
    rmse_stats = (
        {"mean_rmse": fmean(errors), "rmse_stddev": stdev(errors)} if errors else {}
    )
    return build_report_table(
        spark,
        [record | rmse_stats for record in records],
        "seed int, n_scored bigint, test_rmse double, mean_rmse double, rmse_stddev double, "
        "n_users bigint, list_overlap double, same_best_share double",
    )
