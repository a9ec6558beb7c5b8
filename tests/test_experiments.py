"""Test hyperparameter searches and learning curves against individually fitted models."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.operators import tuning
from starweave.operators.factorization import fit
from starweave.operators.model import FactorModel, Settings
from starweave.operators.recommendations import recommend
from starweave.operators.splits import split_holdout
from starweave.plans import experiments
from starweave.sources.store import VersionedStore
from starweave.sources.tables import read_ratings
from tests import checks
from tests.runs import parametrize_runs


@parametrize_runs(experiments.tune_model_grid)
def test_grid_search_selects_refits_and_saves_best_model(spark, run):
    assert [row[:3] for row in run.rows] == list(
        product((1, 2), (0.01, 0.02), (1.0, 2.0))
    )
    best = min(run.rows, key=lambda row: (round(row.validation_rmse, 6), *row[:3]))
    assert [row for row in run.rows if row.is_best] == [best]
    validation_rmses = [row.validation_rmse for row in run.rows]
    assert validation_rmses[::2] == validation_rmses[1::2]

    train, test = checks.split_at_hash(checks.read_valid_ratings(run.site), "b333")
    inner_train, validation = checks.split_at_hash(train, "8666")
    initial_vectors = dict.fromkeys(
        checks.count_by_key(inner_train, "user_id"), np.ones(1)
    )
    for row in run.rows[:4]:
        errors = checks.errors(
            validation, *checks.run_als_sweep(inner_train, initial_vectors, reg=row.reg)
        )
        assert row.n_validated == len(errors)
        assert row.validation_rmse == pytest.approx(checks.root_mean_square(errors))

    saved_vectors = (
        FactorModel.load(VersionedStore(spark, run.out_dir).latest())
        .vectors()
        .collect()
    )
    model = checks.assert_fitted(saved_vectors, train, reg=best.reg, nonnegative=True)
    errors = checks.errors(test, *model)
    assert {row.n_tested for row in run.rows} == {len(errors)}
    assert best.test_rmse == pytest.approx(checks.root_mean_square(errors))


def test_evaluation_preserves_order_of_heterogeneous_candidates(spark, odd_site):
    candidates = tuning.build_param_grid(
        Settings(start="digest"), reg=(0.1, 0.3), sweeps=(1, 2)
    )[:3]
    results = tuning.evaluate_candidates(
        *split_holdout(read_ratings(spark, odd_site)), candidates
    )
    train, test = checks.split_at_hash(checks.read_valid_ratings(odd_site))
    for config, result in zip(candidates, results):
        users = checks.init_vectors_from_hash(train, 3)
        for _ in range(config.sweeps):
            users, businesses = checks.run_als_sweep(train, users, reg=config.reg)
        expected = checks.root_mean_square(checks.errors(test, users, businesses))
        assert result.rmse == pytest.approx(expected)


def test_best_index_prefers_first_near_tie_and_ranks_none_last():
    assert tuning.find_best_index([None, 1.0000004, 1.0000001, 2.0]) == 1
    assert tuning.find_best_index([None, None]) == 0


@parametrize_runs(experiments.cross_validate_grid)
def test_cross_validation(run):
    ratings = checks.read_valid_ratings(run.site)
    folds = [int(checks.md5(rating["review_id"])[0], 16) % 4 for rating in ratings]
    assert [row[:3] for row in run.rows] == list(
        product((1, 2), (0.01, 0.02), range(4))
    )

    for row in run.rows:
        train = [rating for rating, fold in zip(ratings, folds) if fold != row.fold]
        test = [rating for rating, fold in zip(ratings, folds) if fold == row.fold]
        initial_vectors = checks.init_vectors_from_hash(train, row.n_factors)
        errors = checks.errors(
            test,
            *checks.run_als_sweep(train, initial_vectors, reg=row.reg, nonnegative=True)
        )
        assert row.n_scored == len(errors)
        assert row.rmse == pytest.approx(checks.root_mean_square(errors))
        fold_rmses = [other.rmse for other in run.rows if other[:2] == row[:2]]
        assert row.mean_rmse == pytest.approx(np.mean(fold_rmses))
    best = min(run.rows, key=lambda row: (round(row.mean_rmse, 6), *row[:2]))
    assert [row[:2] for row in run.rows if row.is_best] == [best[:2]] * 4


@parametrize_runs(experiments.learning_curve)
def test_learning_curve(run):
    train, test = checks.split_at_hash(checks.read_valid_ratings(run.site))
    users, expected = checks.init_vectors_from_hash(train, 3), []
    for sweep in range(1, 11):
        users, businesses = checks.run_als_sweep(train, users)
        errors = (checks.errors(subset, users, businesses) for subset in (train, test))
        loss = checks.total_loss(train, users, businesses)
        expected.append((sweep, loss, *map(checks.root_mean_square, errors)))
    np.testing.assert_allclose(run.rows, expected, rtol=1e-8)


@parametrize_runs(experiments.seed_stability, on=["odd"], n_seeds=3)
def test_seed_stability_matches_separate_runs(spark, run):
    train_df, test_df = split_holdout(read_ratings(spark, run.site))
    models = [fit(train_df, Settings(seed=row.seed)) for row in run.rows]
    rmses = [
        tuning.compute_error_metrics(model.predict(test_df)).rmse for model in models
    ]
    assert [row.test_rmse for row in run.rows] == pytest.approx(rmses)
    assert run.rows[0].mean_rmse == pytest.approx(np.mean(rmses))
    assert run.rows[0].rmse_stddev == pytest.approx(np.std(rmses, ddof=1))

    base_recs, *other_recs = (
        dict(recommend(m).select("id", F.col("matches.id")).collect()) for m in models
    )
    pairs = [(base_recs[user], recs[user]) for recs in other_recs for user in base_recs]
    assert run.rows[0].n_users == len(base_recs)
    overlaps = [len({*a} & {*b}) / 3 for a, b in pairs]
    assert run.rows[0].list_overlap == pytest.approx(np.mean(overlaps))
    assert run.rows[0].same_best_share == pytest.approx(
        np.mean([a[0] == b[0] for a, b in pairs])
    )
