"""Test scalability: balanced partitions, pruned scans and broadcast size limits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave import limits
from starweave.operators import convergence, ordering, regression
from starweave.operators.losses import ExplicitLoss
from starweave.operators.matrix import CachedRatingMatrix, RatingMatrix
from starweave.operators.model import Settings
from starweave.operators.records import merge_into
from starweave.operators.skew import lookup
from starweave.plans import evaluation, experiments, preparation
from starweave.sides import Side
from starweave.sources.changelog import UpsertTable
from starweave.sources.scratch import materialize
from starweave.sources.tables import read_ratings
from tests import checks

N_ROWS = 60_000


@pytest.fixture
def skewed(spark, settings, monkeypatch):
    """Return user-business pairs in which business 0 is a hot key with a third of the rows.

    Disables broadcast joins and AQE partition coalescing.
    """
    monkeypatch.setattr("starweave.operators.matrix.task_count", lambda cells: 8)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            limits.HOT_KEY_ROWS.setting: "500",
        }
    )
    return spark.range(0, N_ROWS, numPartitions=40).selectExpr(
        "id AS user_id", "if(id % 3 = 0, 0, id % 1000) AS business_id"
    )


@pytest.fixture
def businesses(spark):
    return spark.range(900).selectExpr("id AS business_id", "2 * id AS value")


def largest_partition_fraction(df) -> float:
    sizes = dict(df.groupBy(F.spark_partition_id().alias("task")).count().collect())
    return max(sizes.values()) / sum(sizes.values())


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_salted_join_reduces_skew_and_matches_plain_join(skewed, businesses):
    plain_df = skewed.join(businesses, "business_id", "left")
    salted_df = lookup(skewed, {"business_id": businesses}, "left").select(
        plain_df.columns
    )
    assert largest_partition_fraction(plain_df) > 1 / 3
    assert largest_partition_fraction(salted_df) < 1 / 5
    assert sorted(salted_df.collect()) == sorted(plain_df.collect())


def test_repartitioning_by_id_splits_hot_key(skewed):
    assert (
        largest_partition_fraction(RatingMatrix(skewed).gather(skewed, Side.BUSINESS))
        < 1 / 4
    )


def test_cached_matrix_is_balanced_and_recomputed_after_eviction(
    spark, skewed, businesses
):
    with CachedRatingMatrix(skewed) as matrix:
        assert (
            largest_partition_fraction(matrix.join(Side.BUSINESS, businesses)) < 1 / 4
        )
        spark.catalog.clearCache()
        expected = skewed.filter("business_id < 900").count()
        assert matrix.join(Side.BUSINESS, businesses).count() == expected


def test_hot_key_shuffles_one_row_per_task_at_high_rank(skewed, settings, monkeypatch):
    pre_aggregate = regression._summed_in_tasks
    partials = []
    monkeypatch.setattr(
        regression,
        "_summed_in_tasks",
        lambda *args: partials.append(pre_aggregate(*args)) or partials[-1],
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    features_df = skewed.coalesce(4).withColumn("x", F.array_repeat(F.lit(0.25), 16))
    equations = regression.NormalEquations("x", 16, "1", "3", "n", {"n": "1"})
    hot_key_row = (
        equations.per_group(features_df, ["business_id"])
        .filter("business_id = 0")
        .first()
    )
    assert hot_key_row.n > N_ROWS / 3 and hot_key_row.vector == pytest.approx(
        [0.375] * 16
    )
    assert partials[0].filter("business_id = 0").count() == 4


def test_high_rank_partial_aggregates_do_not_exceed_input_size(
    spark, settings, monkeypatch
):
    pre_aggregate = regression._summed_in_tasks
    partials = []
    monkeypatch.setattr(
        regression,
        "_summed_in_tasks",
        lambda *args: partials.append(pre_aggregate(*args)) or partials[-1],
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    # Groups of 1 to 39 rows, distributed evenly across four partitions.
    features_df = spark.range(0, 400, numPartitions=4).selectExpr(
        "int(sqrt(id % 100 * 4 + id div 100)) AS key",
        "transform(sequence(1, 16), axis -> sin(id * axis)) AS x",
    )
    solved_df = regression.NormalEquations(
        "x", 16, "2", "3", "n", {"n": "1"}
    ).per_group(features_df, ["key"])
    vectors = dict(solved_df.select("key", "vector").collect())
    input_rows = features_df.collect()
    for key in range(20):
        x = np.array([row.x for row in input_rows if row.key == key])
        expected = np.linalg.solve(2 * x.T @ x + len(x) * np.eye(16), 3 * x.sum(axis=0))
        assert vectors[key] == pytest.approx(expected)
    shuffle_sizes = partials[0].groupBy("key").agg(F.sum(F.size("sums"))).collect()
    assert all(n_values <= (2 * key + 1) * (16 + 3) for key, n_values in shuffle_sizes)


def test_errors_by_sweep_uses_integer_ids_and_colocates_user_rows(
    spark, settings, monkeypatch
):
    solve = ExplicitLoss.best_vectors
    stats_by_side = {}

    def spy_best_vectors(loss, paired, side, partners):
        key_partitions_df = paired.select(side.key, F.spark_partition_id()).distinct()
        stats_by_side[side] = dict(paired.dtypes)[side.key], key_partitions_df.count()
        return solve(loss, paired, side, partners)

    monkeypatch.setattr(ExplicitLoss, "best_vectors", spy_best_vectors)
    monkeypatch.setattr("starweave.operators.matrix.task_count", lambda cells: 8)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ratings_df = spark.range(300).selectExpr(
        "'u' || id % 50 AS user_id",
        "'b' || id % 31 AS business_id",
        "1D + id % 4 AS stars",
    )
    (metrics,) = convergence.errors_by_sweep(
        ratings_df, ratings_df, Settings(start="digest")
    ).collect()
    assert metrics.test_rmse == pytest.approx(metrics.train_rmse)
    assert (
        stats_by_side[Side.USER] == ("int", 50)
        and stats_by_side[Side.BUSINESS][0] == "int"
    )


def test_prepartitioned_matrix_joins_without_reshuffling(skewed, businesses, capsys):
    with RatingMatrix(skewed) as matrix:
        assert largest_partition_fraction(matrix.layout(Side.BUSINESS)) < 1 / 4
        joined_df = matrix.join(Side.BUSINESS, businesses)
        assert joined_df.count() == skewed.filter("business_id < 900").count()
        plan_above_scan, cache_scan, _ = get_query_plan(joined_df, capsys).partition(
            "InMemoryTableScan"
        )
        assert cache_scan and "Exchange" not in plan_above_scan


def test_merge_prunes_stored_rows_by_incoming_keys(spark, settings, tmp_path, written):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = UpsertTable(spark, str(tmp_path), "key bigint, value int", ["key"])
    table.write(
        spark.range(5000).selectExpr("nullif(id, 0) AS key", "0 AS value"), "old"
    )
    incoming_df = spark.createDataFrame(
        [(1, 0), (2, 7), (-1, 8), (None, 9)], "key int, value int"
    )
    assert table.read(needed=incoming_df.select("key")).count() < 50

    outcomes = {
        row.key: row.outcome for row in merge_into(table, incoming_df, "new").collect()
    }
    assert outcomes == {1: "unchanged", 2: "updated", -1: "inserted", None: "inserted"}
    rows = table.settled().collect()
    assert len(rows) == 5001
    assert dict(rows) == dict.fromkeys(range(1, 5000), 0) | {2: 7, -1: 8, None: 9}
    assert sum(materialized.n_rows for materialized in written) < 100


def test_global_row_numbering_is_distributed_across_partitions(skewed):
    order = [F.desc("user_id")]
    for numbered_df in (
        ordering.with_distributed_row_number(skewed, [], order),
        ordering.running_totals(skewed, [], order, place=F.lit(1)),
    ):
        assert numbered_df.filter(f"place + user_id = {N_ROWS}").count() == N_ROWS
        assert largest_partition_fraction(numbered_df.filter("place > 0")) < 1 / 2


@pytest.mark.parametrize(
    "limit, fits", [("9MB", True), ("1m", True), ("2k", False), ("-1", False)]
)
def test_table_is_broadcast_only_within_threshold(spark, settings, capsys, limit, fits):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    lookup_df = materialize(spark.range(10_000))
    assert limits.fits_broadcast(lookup_df) == fits
    joined_df = lookup(spark.range(1_000_000), {"id": lookup_df})
    assert ("BroadcastHashJoin" in get_query_plan(joined_df, capsys)) == fits


def test_split_prunes_columns_and_avoids_shuffle(spark, sample_site, capsys):
    plan = get_query_plan(preparation.split_train_test(spark, sample_site), capsys)
    assert (
        "struct<review_id:string,user_id:string,business_id:string,stars:double>"
        in plan
    )
    assert "GreaterThanOrEqual(stars,1.0)" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "job", [evaluation.predict_held_out, experiments.tune_model_grid]
)
def test_reviews_are_scanned_at_most_three_times_without_broadcasts(
    spark, settings, sample_site, monkeypatch, job
):
    ratings_df = read_ratings(spark, sample_site)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def run_job():
        return job(spark, sample_site).drop("user_vector", "business_vector").collect()

    expected = run_job()
    instrumented_df = ratings_df.mapInArrow(count_rows, ratings_df.schema)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            limits.HOT_KEY_ROWS.setting: "200",
        }
    )
    monkeypatch.setattr(f"{job.__module__}.read_ratings", lambda *_: instrumented_df)
    checks.assert_same_rows(run_job(), expected)
    assert 0 < rows_read.value <= 3 * ratings_df.count()
