"""Tune, save, load and apply a ``pyspark.ml`` pipeline that combines id indexing and ALS."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.estimators import IdIndexer, StarALS
from starweave.operators import tuning
from starweave.operators.skew import materialize_if_large
from starweave.operators.splits import is_hash_below
from starweave.sides import Side
from starweave.sources.exports import Export
from starweave.sources.scratch import frees_intermediates, resolve_output_dir
from starweave.sources.store import VersionedStore
from starweave.sources.tables import read_ratings

logger = logging.getLogger(__name__)

FIT_FRACTION = 0.75
# Scoring needs only the ids, so a line's star rating is not validated.
PAIR_EXPORT = Export(
    "review_lines",
    {"user_id": "string", "business_id": "string"},
    ids=("user_id", "business_id"),
)


@frees_intermediates
def score_export_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    user_blocks: int = 1,
    business_blocks: int = 10,
) -> DataFrame:
    """Tune and save the indexing and ALS pipeline, then reload it and score the export.

    Commits one version to ``out_dir``, containing the pipelines ``untrained`` and ``trained`` and
    the tables ``user_vectors``, ``business_vectors`` and ``scores``. Its metadata records the
    number of lines dropped because they are invalid or reference an id without ratings.
    """
    draft = VersionedStore(spark, resolve_output_dir(spark, out_dir)).draft("unit")
    _build_pipeline(user_blocks, business_blocks).save(draft.path("untrained"))
    pipeline = Pipeline.load(draft.path("untrained"))
    _tune_and_fit(pipeline, read_ratings(spark, data_dir)).save(draft.path("trained"))

    pipeline_model = PipelineModel.load(draft.path("trained"))
    model = pipeline_model.stages[-1]
    pairs, n_invalid = PAIR_EXPORT.records(spark, data_dir)
    scores = pipeline_model.transform(pairs).select(
        *("line_id", "user_id", "business_id", "user_no", "business_no"),
        F.lit(model.getRank()).alias("n_factors"),
        F.lit(model.getRegParam()).alias("reg"),
        F.col("prediction").cast("float"),
    )
    draft.write_all(
        {"user_vectors": model.userFactors, "business_vectors": model.itemFactors}
    )
    scores = draft.write("scores", scores)
    version = draft.commit(n_left_out=n_invalid + pairs.count() - scores.count())
    logger.info("report: %s", version.facts)
    return scores


def _build_pipeline(user_blocks: int, business_blocks: int) -> Pipeline:
    """Build the pipeline. ALS uses string ids, which it hashes for reproducible initialisation."""
    indexers = [
        IdIndexer().setInputCol(side.key).setOutputCol(side.number) for side in Side
    ]
    als = (
        StarALS().setUserCol("user_id").setItemCol("business_id").setRatingCol("stars")
    )
    als.setNonnegative(True).setStart("digest").setMaxIter(1).setColdStartStrategy(
        "drop"
    )
    als.setNumUserBlocks(user_blocks).setNumItemBlocks(business_blocks)
    return Pipeline(stages=[*indexers, als])


def _tune_and_fit(unit: Pipeline, ratings: DataFrame) -> PipelineModel:
    """Evaluate the parameter grid in one batched fit, then fit the pipeline on all ratings."""
    is_train = is_hash_below(FIT_FRACTION).alias("fits")
    ratings = materialize_if_large(
        ratings.select("user_id", "business_id", "stars", is_train)
    )
    als = unit.getStages()[-1]
    candidates = tuning.build_param_grid(als.settings, rank=(1, 2), reg=(0.01, 0.02))
    results = tuning.evaluate_candidates(
        ratings.filter("fits"), ratings.filter("NOT fits"), candidates
    )
    best = candidates[tuning.find_best_index([result.rmse for result in results])]
    return unit.fit(ratings, {als.rank: best.rank, als.regParam: best.reg})
