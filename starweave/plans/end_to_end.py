"""The two end-to-end pipelines from raw JSON to an evaluated model and recommendations with names.

Each commits one version to ``out_dir`` containing the model, its ``dictionary``, ``lists`` (one
nested list per user), ``named`` (one row per recommendation) and the run report as metadata.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.concurrency import run_concurrently
from starweave.operators import metrics
from starweave.operators.factorization import fit
from starweave.operators.indexing import build_dictionary, filter_side
from starweave.operators.model import DEFAULT_SEED, FactorModel, Settings
from starweave.operators.recommendations import (
    TOP_K,
    named_recommendations,
    format_matches,
    recommend,
)
from starweave.operators.records import get_latest_records
from starweave.operators.splits import split_holdout, sample
from starweave.operators.tuning import search_grid, build_default_grid
from starweave.sides import Side
from starweave.sources.exports import NAME_EXPORTS, RATING_EXPORT
from starweave.sources.scratch import (
    frees_intermediates,
    materialize,
    materialize_with_metrics,
    resolve_output_dir,
)
from starweave.sources.store import Draft, VersionedStore

logger = logging.getLogger(__name__)

PREVIEW_USERS = 3

# Fits a model and writes it to the draft. Returns the model, test set and extra report fields.
Trainer = Callable[[DataFrame, Draft], tuple[FactorModel, DataFrame, Mapping[str, Any]]]


@frees_intermediates
def recommend_fixed_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    half_sample: bool = False,
    preview: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load raw JSON, train and evaluate a fixed-config model and return recommendations with names.

    ``half_sample`` uses a random 50% sample of the reviews. ``preview`` limits output to the three
    most active users. Rows are ordered by user index, with each user's top-ranked business last.
    """

    def train(ratings: DataFrame, draft: Draft):
        training, test = split_holdout(ratings)
        return fit(training, settings, draft), test, {}

    return _run_pipeline(
        spark, data_dir, out_dir, train, half_sample, preview, settings.seed
    )


@frees_intermediates
def recommend_tuned_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    half_sample: bool = False,
    preview: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load raw JSON, select and evaluate a model by grid search, and return its recommendations.

    See ``recommend_fixed_model`` for ``half_sample``, ``preview`` and the output format.
    """

    def train(ratings: DataFrame, draft: Draft):
        result = search_grid(ratings, build_default_grid(seed), draft)
        return result.model, result.test, {"grid": result.report()}

    return _run_pipeline(spark, data_dir, out_dir, train, half_sample, preview, seed)


def _run_pipeline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    train: Trainer,
    half_sample: bool,
    preview: bool,
    seed: int,
) -> DataFrame:
    ratings, names, rejected_counts = _read_exports(spark, data_dir)
    if half_sample:
        ratings = sample(ratings, 0.5, seed)
    draft = VersionedStore(spark, resolve_output_dir(spark, out_dir)).draft()

    (model, test, training_report), dictionary = run_concurrently(
        spark,
        lambda: train(ratings, draft),
        lambda: draft.write("dictionary", build_dictionary(ratings)),
    )
    recommendations, test_metrics = run_concurrently(
        spark,
        lambda: _write_recommendations(draft, model, dictionary, names, preview),
        lambda: _compute_test_metrics(model, test),
    )
    version = model.commit(
        draft, lines_left_out=rejected_counts, **training_report, **test_metrics
    )
    logger.info("report: %s", version.facts)
    return recommendations.orderBy("user_no", "score", F.desc("pos"))


def _read_exports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[Side, DataFrame], dict[str, int]]:
    """Return the ratings, the latest names per side and the rejected line count per export."""
    exports = [RATING_EXPORT, *NAME_EXPORTS.values()]
    readers = (partial(export.records, spark, data_dir) for export in exports)
    (ratings, *name_dfs), rejected_counts = zip(*run_concurrently(spark, *readers))
    names = {
        side: get_latest_records(df, side.key, ["name"]).select(side.key, "name")
        for side, df in zip(NAME_EXPORTS, name_dfs)
    }
    return (
        ratings,
        names,
        {export.name: count for export, count in zip(exports, rejected_counts)},
    )


def _write_recommendations(
    draft: Draft,
    model: FactorModel,
    dictionary: DataFrame,
    names: Mapping[Side, DataFrame],
    preview: bool,
) -> DataFrame:
    """Write the ``lists`` and ``named`` recommendation tables and return ``named``."""
    most_active_users = filter_side(dictionary, Side.USER).filter(
        F.col("id_no") < PREVIEW_USERS
    )
    target_users = most_active_users.selectExpr("id AS user_id") if preview else None
    top_k_lists = materialize(recommend(model, users=target_users))
    recommendations_col = format_matches(Side.BUSINESS).alias("recommendations")
    recommendations, _ = run_concurrently(
        top_k_lists.sparkSession,
        lambda: draft.write(
            "named", named_recommendations(top_k_lists, dictionary, names)
        ),
        lambda: draft.write(
            "lists",
            top_k_lists.select(F.col("id").alias("user_id"), recommendations_col),
        ),
    )
    return recommendations


def _compute_test_metrics(model: FactorModel, test: DataFrame) -> dict[str, Any]:
    predictions, error_metrics = materialize_with_metrics(
        model.predict(test).select("user_id", "business_id", "stars", "prediction"),
        n_tested=F.count("*"),
        test_rmse=metrics.rmse(),
    )
    ranking = metrics.ranking_summary(
        metrics.rank_businesses(predictions), [TOP_K]
    ).first()
    return error_metrics | {
        "mean_avg_precision": ranking.mean_avg_precision,
        f"precision_at_{TOP_K}": ranking.precision_at_k,
    }
