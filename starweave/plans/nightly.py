"""Scheduled pipeline that retrains the model and refreshes a site's recommendations.

All pipeline state is stored in one directory::

    ratings/, user_names/, business_names/   current records, upserted from every export
    dictionary/                              stable id-to-index mappings
    runs/                                    the fingerprint of each run's input files
    models/                                  the initial model and each run's challenger
    decisions/                               each run's promotion decision and its metrics
    serving/                                 the champion model, refitted on all ratings
    published/                               each run's recommendations, with display names

New input files start a new run. Every step commits its result under the run's label and is skipped
if that label already exists, so an interrupted run can be safely restarted, even on a later day.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.concurrency import run_concurrently
from starweave.operators import tuning
from starweave.operators.factorization import load_or_fit
from starweave.operators.indexing import StoredDictionary
from starweave.operators.metrics import rmse
from starweave.operators.model import FactorModel, Settings
from starweave.operators.recommendations import named_recommendations, recommend
from starweave.operators.skew import materialize_if_large
from starweave.operators.splits import TUNING_TRAIN_FRACTION, split_by_hash
from starweave.plans.loading import merge_export, open_ratings_table
from starweave.sides import Side
from starweave.sources.changelog import UpsertTable
from starweave.sources.exports import EXPORTS, NAME_EXPORTS, RATING_EXPORT
from starweave.sources.fingerprints import files_fingerprint
from starweave.sources.scratch import (
    frees_intermediates,
    materialize,
    resolve_output_dir,
)
from starweave.sources.store import VersionedStore, Version
from starweave.sources.tables import read_names, table_path

logger = logging.getLogger(__name__)

NIGHTLY_GRID = tuning.build_param_grid(
    Settings(nonnegative=True), rank=(1, 2), reg=(0.01, 0.02, 0.1)
)
_INITIAL_LABEL = "initial"


@frees_intermediates
def nightly_retrain_and_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    night: date | None = None,
) -> DataFrame:
    """Merge the new export, retune, promote the model if it is better, and publish recommendations.

    The first run in ``out_dir`` bootstraps from the source tables and the default model. ``night``
    labels a new run and defaults to today. Returns the published recommendations, which exclude
    businesses the user has already reviewed, with the promotion decision on every row.
    """
    pipeline = _NightlyPipeline(spark, data_dir, resolve_output_dir(spark, out_dir))
    label = pipeline.begin_or_resume(night or date.today())
    published = pipeline.published.latest(label)
    if not published:
        ratings = pipeline.take_in_export(label)
        decision = pipeline.decisions.latest(label) or pipeline.challenge(
            ratings, label
        )
        published = pipeline.publish(ratings, decision, label)

    metadata = published.facts
    return published.table("named").select(
        *(
            "user_no",
            "pos",
            "user_id",
            "user_name",
            "business_no",
            "business_id",
            "business_name",
        ),
        "score",
        F.lit(metadata["promoted"]).alias("promoted"),
        F.lit(metadata["current_rmse"]).cast("double").alias("current_rmse"),
        F.lit(metadata["challenger_rmse"]).cast("double").alias("challenger_rmse"),
    )


class _NightlyPipeline:
    """Persistent state and processing steps of the nightly pipeline."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str):
        self.spark, self.data_dir = spark, data_dir
        self.ratings = open_ratings_table(spark, data_dir, f"{folder}/ratings")
        self.names = {
            side: UpsertTable(
                spark,
                f"{folder}/{side.value}_names",
                f"{side.key} string, name string",
                [side.key],
            )
            for side in Side
        }
        self.dictionary = StoredDictionary(spark, f"{folder}/dictionary")
        self.runs = VersionedStore(spark, f"{folder}/runs")
        self.models = VersionedStore(spark, f"{folder}/models")
        self.decisions = VersionedStore(spark, f"{folder}/decisions")
        self.serving = VersionedStore(spark, f"{folder}/serving")
        self.published = VersionedStore(spark, f"{folder}/published")
        if not self.decisions.latest():
            self._set_up()

    def begin_or_resume(self, night: date) -> str:
        """Return the last run's label if the input files are unchanged, or else a new run's."""
        paths = [export.path(self.spark, self.data_dir) for export in EXPORTS]
        fingerprint = files_fingerprint(
            self.spark, table_path(self.data_dir, "reviews"), *paths
        )
        runs, label = self.runs.versions(), f"night-{night}"
        if runs and runs[-1].facts["inputs"] == fingerprint:
            return runs[-1].label
        if n_prior_runs := sum(run.label.startswith(label) for run in runs):
            label = f"{label}-run-{n_prior_runs + 1}"
        return self.runs.commit({}, label, inputs=fingerprint).label

    def take_in_export(self, label: str) -> DataFrame:
        """Upsert the three exports, index the new ids, and return all current ratings."""
        merges = [
            (self.ratings, RATING_EXPORT),
            *zip(self.names.values(), NAME_EXPORTS.values()),
        ]
        run_concurrently(
            self.spark,
            *(partial(merge_export, *x, self.data_dir, label) for x in merges),
        )
        ratings = self.ratings.settled()
        self.dictionary.extend(ratings, label)
        return ratings

    def challenge(self, ratings: DataFrame, label: str) -> Version:
        """Tune a challenger model and promote it if its RMSE is lower than the champion's.

        Both are evaluated on the same ratings: those that both can score in the 30% holdout set,
        which is excluded from training.
        """
        if not self.models.latest(label):
            draft = self.models.draft(label)
            search = tuning.search_grid(ratings, NIGHTLY_GRID, draft)
            search.model.commit(draft, grid=search.report())
        champion_label = self.decisions.latest().facts["serving"]
        _, test = split_by_hash(ratings, TUNING_TRAIN_FRACTION)
        test = materialize_if_large(test.select("user_id", "business_id", "stars"))
        champion_predictions = (
            self._model(champion_label)
            .predict(test, like=test)
            .selectExpr(*test.columns, "prediction AS current")
        )
        predictions = self._model(label).predict(champion_predictions, like=test)
        n_compared, champion_rmse, challenger_rmse = predictions.agg(
            F.count("*"), rmse("current"), rmse()
        ).first()

        # If there are no ratings to compare on, promote only when the champion model is empty.
        promoted = (
            challenger_rmse < champion_rmse
            if n_compared
            else self._model(champion_label).users.isEmpty()
        )
        metadata = {
            "serving": label if promoted else champion_label,
            "promoted": promoted,
            "n_compared": n_compared,
            "current_rmse": champion_rmse,
            "challenger_rmse": challenger_rmse,
        }
        logger.info("%s: %s", label, metadata)
        return self.decisions.commit({}, label, **metadata)

    def publish(self, ratings: DataFrame, decision: Version, label: str) -> Version:
        """Refit the champion on all ratings, including the holdout, and publish recommendations."""
        champion = self._model(decision.facts["serving"])
        model = load_or_fit(self.serving, label, ratings, champion.settings)
        recs = materialize(recommend(model, seen=ratings))
        names = {side: table.read() for side, table in self.names.items()}
        named_recs = named_recommendations(recs, self.dictionary.read(), names)
        return self.published.commit({"named": named_recs}, label, **decision.facts)

    def _set_up(self) -> None:
        def write_names() -> None:
            for side, table in self.names.items():
                table.write(read_names(self.spark, self.data_dir, side), _INITIAL_LABEL)

        ratings = self.ratings.read()
        train, _ = split_by_hash(ratings, TUNING_TRAIN_FRACTION)
        run_concurrently(
            self.spark,
            write_names,
            lambda: self.dictionary.extend(ratings, _INITIAL_LABEL),
            lambda: load_or_fit(self.models, _INITIAL_LABEL, train),
        )
        self.decisions.commit({}, _INITIAL_LABEL, serving=_INITIAL_LABEL)

    def _model(self, label: str) -> FactorModel:
        return FactorModel.load(self.models.latest(label))
