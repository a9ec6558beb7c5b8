"""Bootstrap confidence interval for test RMSE, clustered by user."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.metrics import squared_error
from starweave.operators.model import DEFAULT_SEED
from starweave.sources.scratch import materialize_with_metrics

USERS_PER_BUCKET = 20_000
# Limits the size of the broadcast table of sample counts per resample and bucket.
MAX_BUCKETS = 4096


def rmse_interval(
    predictions: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 2000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the RMSE and its bootstrap interval as one row: ``n_users, rmse, rmse_low, rmse_high``.

    Resampling is by user, because a user's errors are correlated. Each resample is an exact sample
    with replacement, drawn in two stages: first the sample count for each hash bucket of users,
    then the users themselves within each bucket's task. Resampled rows are never materialized.
    """
    users, metrics = materialize_with_metrics(
        predictions.groupBy("user_id").agg(
            F.sum(squared_error()).alias("squares"),
            F.count("*").cast("double").alias("n"),
        ),
        n_users=F.count("*"),
        rmse=F.expr("sqrt(sum(squares) / sum(n))"),
    )
    n_buckets = min(
        MAX_BUCKETS, max(1, math.ceil(metrics["n_users"] / USERS_PER_BUCKET))
    )
    bucketed = users.withColumn(
        "bucket", F.pmod(F.xxhash64("user_id"), F.lit(n_buckets))
    )
    bucket_sizes = dict(bucketed.groupBy("bucket").count().collect())
    probabilities = [
        bucket_sizes.get(bucket, 0) / max(1, metrics["n_users"])
        for bucket in range(n_buckets)
    ]
    sample_counts = predictions.sparkSession.sparkContext.broadcast(
        np.random.default_rng(seed).multinomial(
            metrics["n_users"], probabilities, n_resamples
        )
    )

    def resample_bucket(key: tuple, bucket_users: pa.Table) -> pa.Table:
        bucket, bucket_users = key[0].as_py(), bucket_users.sort_by("user_id")
        squared_errors = bucket_users["squares"].to_numpy()
        counts = bucket_users["n"].to_numpy()
        rng = np.random.default_rng([seed, bucket + 1])
        samples = (
            rng.integers(len(bucket_users), size=size)
            for size in sample_counts.value[:, bucket]
        )
        sums = np.array(
            [
                (squared_errors[indices].sum(), counts[indices].sum())
                for indices in samples
            ]
        )
        return pa.table(
            {"resample": np.arange(len(sums)), "squares": sums[:, 0], "n": sums[:, 1]}
        )

    partial_sums = (
        bucketed.repartition(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(resample_bucket, "resample bigint, squares double, n double")
    )
    errors = partial_sums.groupBy("resample").agg(
        F.expr("sqrt(sum(squares) / sum(n)) AS error")
    )
    tail = (1 - confidence) / 2
    return errors.agg(
        F.lit(metrics["n_users"]).cast("long").alias("n_users"),
        F.lit(metrics["rmse"]).cast("double").alias("rmse"),
        F.percentile("error", tail).alias("rmse_low"),
        F.percentile("error", 1 - tail).alias("rmse_high"),
    )
