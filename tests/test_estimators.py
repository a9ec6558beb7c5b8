"""Test the custom estimators with MLlib's pipeline, tuning and persistence APIs."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from starweave.estimators import IdIndexer, StarALS
from starweave.plans import loading_sql, saved_unit
from starweave.sources.store import VersionedStore
from starweave.sources.tables import read_ratings
from tests import checks
from tests.runs import parametrize_runs


def test_id_indexer_matches_string_indexer(spark, sample_site):
    ratings = read_ratings(spark, sample_site).select("user_id")
    stages = [
        IdIndexer(inputCol="user_id", outputCol="own"),
        StringIndexer(inputCol="user_id", outputCol="expected"),
    ]
    model = Pipeline(stages=stages).fit(ratings)
    assert model.transform(ratings).filter("own = expected").count() == ratings.count()
    unseen_df = spark.createDataFrame([("nobody",), (None,)], "user_id string")
    assert [row.own for row in model.stages[0].transform(unseen_df).collect()] == [
        None,
        None,
    ]


def test_train_validation_split_selects_best_model_and_recommends_top_k(
    spark, odd_site
):
    column_mapping = {"business_id": "place", "stars": "given"}
    ratings = read_ratings(spark, odd_site).withColumnsRenamed(column_mapping)
    indexed_df = (
        IdIndexer(inputCol="user_id", outputCol="who").fit(ratings).transform(ratings)
    )
    als = StarALS(
        userCol="who", itemCol="place", ratingCol="given", rank=2, nonnegative=True
    )
    tvs = TrainValidationSplit(
        estimator=Pipeline(stages=[als]),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(als.regParam, [50.0, 0.1])
        .build(),
        evaluator=RegressionEvaluator(labelCol="given"),
        parallelism=2,
        seed=1,
    )
    (best_model,) = tvs.fit(indexed_df).bestModel.stages
    assert (
        best_model.factors.settings.reg,
        best_model.factors.settings.nonnegative,
    ) == (0.1, True)

    user_factors, business_factors = (
        {row.id: np.array(row.vector) for row in df.collect()}
        for df in (best_model.factors.users, best_model.factors.businesses)
    )
    user_subset_df = spark.createDataFrame([(0,), (5,), (5,), (999_999,)], "who int")
    recs_by_user = dict(best_model.recommendForUserSubset(user_subset_df, 2).collect())
    assert recs_by_user.keys() == {0, 5}
    assert recs_by_user[0][0].asDict().keys() == {"place", "rating"}
    for user, recs in [
        *recs_by_user.items(),
        *best_model.recommendForAllUsers(2).collect(),
    ]:
        checks.assert_top_k_scores(recs, user_factors[user], business_factors, k=2)
    for business, recs in best_model.recommendForAllItems(4).collect():
        checks.assert_top_k_scores(recs, business_factors[business], user_factors, k=4)


def test_cold_start_strategy_drops_rows_or_predicts_nan(spark):
    columns = ["user_id", "business_id", "stars"]
    df = spark.createDataFrame([("u", "b", 4), ("new", "b", 2)], columns)
    model = StarALS(predictionCol="guess").fit(df.filter("stars = 4"))
    assert [row.guess for row in model.transform(df).collect()] == pytest.approx(
        [4], abs=0.01
    )
    predictions_df = model.transform(df, {model.coldStartStrategy: "nan"})
    assert [row.user_id for row in predictions_df.filter("isnan(guess)").collect()] == [
        "new"
    ]
    with pytest.raises(ValueError, match="coldStartStrategy"):
        model.transform(df, {model.coldStartStrategy: "zero"})


def test_id_indexer_applies_handle_invalid_to_unseen_ids(spark):
    df = spark.createDataFrame([("a",), ("b",)], "id string")
    model = (
        IdIndexer().setParams(inputCol="id", outputCol="no").fit(df.filter("id = 'a'"))
    )
    assert dict(model.setHandleInvalid("keep").transform(df).collect()) == {
        "a": 0,
        "b": 1,
    }
    assert dict(model.setHandleInvalid("skip").transform(df).collect()) == {"a": 0}
    with pytest.raises(Exception, match="unknown id: b"):
        model.setHandleInvalid("error").transform(df).collect()


def test_save_load_round_trip_preserves_tuned_pipeline_recommendations(
    spark, odd_site, tmp_path
):
    indexer = IdIndexer().setInputCol("user_id").setOutputCol("who")
    als = (
        StarALS()
        .setUserCol("who")
        .setPredictionCol("guess")
        .setSeed(3)
        .setNumUserBlocks(1)
    )
    Pipeline().setStages([indexer, als]).save(str(tmp_path / "untrained"))
    pipeline = Pipeline.load(str(tmp_path / "untrained"))
    tvs = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(pipeline.getStages()[1].rank, [1, 2])
        .build(),
        evaluator=RegressionEvaluator(labelCol="stars", predictionCol="guess"),
        parallelism=2,
    )
    ratings = read_ratings(spark, odd_site)
    tuned = tvs.fit(ratings).bestModel
    tuned.save(str(tmp_path / "tuned"))
    loaded = PipelineModel.load(str(tmp_path / "tuned"))

    before, after = tuned.stages[1], loaded.stages[1]
    assert (after.getUserCol(), after.getSeed(), after.getRank()) == (
        "who",
        3,
        before.getRank(),
    )
    checks.assert_same_rows(
        loaded.transform(ratings).collect(), tuned.transform(ratings).collect()
    )
    outputs = (
        (x.recommendForAllUsers(3), x.userFactors, x.itemFactors)
        for x in (before, after)
    )
    for original, reloaded in zip(*outputs):
        assert sorted(reloaded.collect()) == sorted(original.collect()) != []


@parametrize_runs(saved_unit.score_export_with_saved_model)
def test_scores_export_with_saved_best_model(spark, run):
    def fit_reference(ratings, rank, reg):
        return checks.run_als_sweep(
            ratings,
            checks.init_vectors_from_hash(ratings, rank),
            reg=reg,
            nonnegative=True,
        )

    def compute_rmse(params):
        return round(
            checks.root_mean_square(
                checks.errors(validation, *fit_reference(train, *params))
            ),
            6,
        )

    ratings = checks.read_valid_ratings(run.site)
    train, validation = checks.split_at_hash(ratings, "c000")
    best_params = min(
        ((rank, reg) for rank in (1, 2) for reg in (0.01, 0.02)), key=compute_rmse
    )
    user_factors, business_factors = fit_reference(ratings, *best_params)
    _, lines = checks.run_sql(run.site, loading_sql.REVIEW_LINE_STATUSES)
    scorable = [
        (x[0], x[3], x[4])
        for x in lines
        if x[3] in user_factors and x[4] in business_factors
    ]
    expected = {
        line_id: user_factors[user] @ business_factors[business]
        for line_id, user, business in scorable
    }
    assert {row.line_id: row.prediction for row in run.rows} == pytest.approx(
        expected, abs=1e-4
    )
    assert {(row.n_factors, row.reg) for row in run.rows} == {best_params}

    counts = checks.count_by_key(ratings, "user_id")
    sorted_user_ids = sorted(counts, key=lambda user: (-counts[user], user))
    assert all(sorted_user_ids[row.user_no] == row.user_id for row in run.rows)
    version = VersionedStore(spark, run.out_dir).latest()
    assert version.facts == {"n_left_out": len(lines) - len(scorable)}
    assert version.table("user_vectors").count() == len(user_factors)
