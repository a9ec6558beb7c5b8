"""Test predictions and metrics against brute-force references and MLlib's evaluators."""

import numpy as np
import pytest
from pyspark.ml.evaluation import RankingEvaluator, RegressionEvaluator

from starweave.operators import bootstrap, metrics
from starweave.plans import evaluation
from starweave.sources.store import VersionedStore
from tests import checks
from tests.runs import get_physical_plan, parametrize_runs

SCORED_SCHEMA = "user_id string, business_id string, stars double, prediction double"
REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars")


def make_known_ids_filter(train):
    users, businesses = (
        checks.count_by_key(train, key) for key in ("user_id", "business_id")
    )
    return (
        lambda rating: rating["user_id"] in users
        and rating["business_id"] in businesses
    )


def sorted_review_tuples(rows):
    return sorted(tuple(row[name] for name in REVIEW_COLUMNS) for row in rows)


def rank_one_errors_by_user(data_dir):
    train, test = checks.split_at_hash(checks.read_valid_ratings(data_dir))
    model = checks.run_als_sweep(
        train, dict.fromkeys(checks.count_by_key(train, "user_id"), np.ones(1))
    )
    by_user = (
        checks.errors(ratings, *model)
        for ratings in checks.group_by_key(test, "user_id").values()
    )
    return [errors for errors in by_user if len(errors)]


@parametrize_runs(evaluation.predict_held_out)
def test_predicts_only_test_ratings_with_known_ids(run):
    train, test = checks.split_at_hash(checks.read_valid_ratings(run.site))
    assert sorted_review_tuples(run.rows) == sorted_review_tuples(
        filter(make_known_ids_filter(train), test)
    )
    dot_products = [np.dot(row.user_vector, row.business_vector) for row in run.rows]
    assert [row.prediction for row in run.rows] == pytest.approx(dot_products, abs=1e-4)


@parametrize_runs(evaluation.predict_with_fallback)
def test_predictions_with_fallback_are_complete_in_range_and_accurate(run):
    train, test = checks.split_at_hash(checks.read_valid_ratings(run.site))
    assert sorted_review_tuples(run.rows) == sorted_review_tuples(test)
    assert all(1 <= row.prediction <= 5 for row in run.rows)
    model_rows = [row for row in run.rows if row.source == "model"]
    assert sorted_review_tuples(model_rows) == sorted_review_tuples(
        filter(make_known_ids_filter(train), test)
    )

    by_business = checks.group_by_key(train, "business_id")

    def predict_baseline(row):
        return np.mean(
            [rating["stars"] for rating in by_business.get(row.business_id, train)]
        )

    fallback_rows = [row for row in run.rows if row.source == "fallback"]
    assert [row.prediction for row in fallback_rows] == pytest.approx(
        list(map(predict_baseline, fallback_rows))
    )
    if len(model_rows) >= 1000:
        model_rmse = checks.root_mean_square(
            row.stars - row.prediction for row in model_rows
        )
        baseline_rmse = checks.root_mean_square(
            row.stars - predict_baseline(row) for row in model_rows
        )
        assert model_rmse < 0.9 * baseline_rmse


@parametrize_runs(evaluation.evaluate_fixed_model)
def test_report_metrics_are_consistent_with_predictions(run):
    train, test = checks.split_at_hash(checks.read_valid_ratings(run.site))
    users = {row.user_id: row for row in run.rows}
    overall = users.pop(None)
    expected_counts = checks.count_by_key(
        filter(make_known_ids_filter(train), test), "user_id"
    )
    assert {user: len(row.scored) for user, row in users.items()} == expected_counts

    for row in users.values():
        assert row.n_scored == len(row.scored)
        assert row.n_liked == len(
            {business for business, stars, _ in row.scored if stars > 2}
        )
        assert row.rmse == pytest.approx(
            checks.root_mean_square(s - p for _, s, p in row.scored)
        )
        expected_metrics = checks.compute_ranking_metrics(row.scored) or (None, None)
        assert (row.avg_precision, row.precision_at_3) == pytest.approx(
            expected_metrics
        )

    residuals = [
        stars - prediction
        for row in users.values()
        for _, stars, prediction in row.scored
    ]
    user_metrics = [
        (row.avg_precision, row.precision_at_3) for row in users.values() if row.n_liked
    ]
    assert overall.scored is None
    assert overall.n_scored == len(residuals)
    assert overall.n_liked == sum(row.n_liked for row in users.values())
    assert overall.rmse == pytest.approx(checks.root_mean_square(residuals))
    assert (overall.avg_precision, overall.precision_at_3) == pytest.approx(
        np.mean(user_metrics, axis=0)
    )


def test_metrics_match_mllib(spark, either_path):
    rng = np.random.default_rng(4)
    rankings = [rng.permutation(size).tolist() for size in (1, 2, 3, 5, 8, 40)]
    likes = [[item for item in ranking if item % 3 == 0] for ranking in rankings]
    rows = [
        (f"u{user}", f"b{item:02d}", 5.0 if item % 3 == 0 else 2.0, float(-position))
        for user, ranking in enumerate(rankings)
        for position, item in enumerate(ranking)
    ]
    scored_df = spark.createDataFrame(
        [*rows, ("likes nothing", "b00", 1.0, 3.0)], SCORED_SCHEMA
    )

    def approx_mllib_metric(predictions, labels, metric):
        pairs = [
            ([*map(float, a)], [*map(float, b)]) for a, b in zip(predictions, labels)
        ]
        pairs_df = spark.createDataFrame(pairs, ["prediction", "label"])
        return pytest.approx(
            RankingEvaluator(metricName=metric, k=3).evaluate(pairs_df)
        )

    summary = metrics.ranking_summary(metrics.rank_businesses(scored_df), [3]).first()
    assert summary.n_users == len(rankings)
    assert summary.mean_avg_precision == approx_mllib_metric(
        rankings, likes, "meanAveragePrecision"
    )
    assert summary.precision_at_k == approx_mllib_metric(
        rankings, likes, "precisionAtK"
    )
    assert summary.recall_at_k == approx_mllib_metric(rankings, likes, "recallAtK")

    swapped_summary = metrics.swapped_ranking_summary(scored_df, [3]).first()
    swapped_args = [sorted(liked) for liked in likes], [
        sorted(ranking)[:3] for ranking in rankings
    ]
    assert swapped_summary.mean_avg_precision == approx_mllib_metric(
        *swapped_args, "meanAveragePrecision"
    )
    assert swapped_summary.precision_at_3 == approx_mllib_metric(
        *swapped_args, "precisionAtK"
    )
    expected_rmse = RegressionEvaluator(labelCol="stars").evaluate(scored_df)
    assert scored_df.agg(metrics.rmse()).first()[0] == pytest.approx(expected_rmse)


@parametrize_runs(evaluation.approx_error_quantiles)
def test_error_quantiles_are_observed_values_within_rank_tolerance(run):
    errors = np.abs(np.concatenate(rank_one_errors_by_user(run.site)))
    assert [row[:2] for row in run.rows] == [
        (p, len(errors)) for p in (0.5, 0.75, 0.9, 0.99)
    ]
    for row in run.rows:
        min_rank = 1 + np.sum(errors < row.abs_error - 1e-9)
        max_rank = np.sum(errors < row.abs_error + 1e-9)
        tolerance = 0.001 * len(errors) + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= row.p * len(errors) <= max_rank + tolerance


@pytest.mark.parametrize("name", ["sample_site", "odd_site"])
def test_confidence_interval_matches_reference_bootstrap(
    spark, name, either_path, request, monkeypatch
):
    data_dir = request.getfixturevalue(name)
    monkeypatch.setattr(bootstrap, "USERS_PER_BUCKET", 30)
    user_stats = np.array(
        [
            (np.sum(errors**2), len(errors))
            for errors in rank_one_errors_by_user(data_dir)
        ]
    )
    row = evaluation.rmse_confidence_interval(spark, data_dir).first()
    assert row.n_users == len(user_stats)
    assert row.rmse == pytest.approx(
        np.sqrt(user_stats[:, 0].sum() / user_stats[:, 1].sum())
    )

    probabilities = [1 / len(user_stats)] * len(user_stats)
    weights = np.random.default_rng(0).multinomial(
        len(user_stats), probabilities, 20_000
    )
    resampled_rmse = np.sqrt(weights @ user_stats[:, 0] / (weights @ user_stats[:, 1]))
    assert 0.01 < np.mean(resampled_rmse < row.rmse_low) < 0.05
    assert 0.95 < np.mean(resampled_rmse < row.rmse_high) < 0.99


@parametrize_runs(evaluation.catalogue_hit_rate)
def test_hit_rate_counts_liked_businesses_in_top_k_unrated(spark, run):
    train, test = checks.split_at_hash(checks.read_valid_ratings(run.site))
    users, businesses = checks.assert_fitted(run.rows, train)
    train_by_user, test_by_user = (
        checks.group_by_key(subset, "user_id") for subset in (train, test)
    )

    for row in (row for row in run.rows if row.side == "user"):
        unrated = businesses.keys() - {
            rating["business_id"] for rating in train_by_user[row.id]
        }
        scores = {
            business: businesses[business] @ users[row.id] for business in unrated
        }
        liked = unrated & {
            x["business_id"] for x in test_by_user[row.id] if x["stars"] > 2
        }
        third_score, fourth_score = (
            sorted(scores.values(), reverse=True) + [-np.inf] * 4
        )[2:4]
        assert row.n_liked == len(liked)
        assert (
            sum(scores[business] > fourth_score + 1e-4 for business in liked)
            <= row.hits
        )
        assert row.hits <= sum(
            scores[business] > third_score - 1e-4 for business in liked
        )
        assert row.recall == (row.hits / len(liked) if liked else None)

    recalls = np.array([row.recall for row in run.rows if row.recall is not None])
    rates = {"hit_rate": np.mean(recalls > 0), "mean_recall": recalls.mean()}
    expected = {"n_users": len(recalls), **rates}
    assert VersionedStore(spark, run.out_dir).latest().facts == pytest.approx(expected)


def test_metrics_do_not_require_collect_list(spark, odd_site, written):
    report_df = evaluation.evaluate_fixed_model(spark, odd_site)
    plans = [
        get_physical_plan(report_df.drop("scored")),
        *(table.plan for table in written),
    ]
    assert "collect_list" in get_physical_plan(report_df) and not any(
        "collect_list" in plan for plan in plans
    )
