"""Multi-sweep ALS training: per-sweep error tracking and training to convergence."""

from __future__ import annotations

import logging
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.draws import random_unit_vector
from starweave.functions.vectors import scale_vector
from starweave.operators.factorization import initial_vector, run_sweep
from starweave.operators.families import VARIANT, ModelFamily
from starweave.operators.indexing import (
    build_dictionary,
    split_dictionary,
    with_id_indices,
)
from starweave.operators.losses import ExplicitLoss
from starweave.operators.matrix import CachedRatingMatrix, RatingMatrix, aggregate_cells
from starweave.operators.metrics import rmse
from starweave.operators.model import FactorModel, Settings
from starweave.sides import Side
from starweave.sources.fingerprints import ratings_fingerprint
from starweave.sources.store import VersionedStore, Version

logger = logging.getLogger(__name__)

SWEEP_LABEL = "sweep"
FINAL_LABEL = "model"
_INIT_SPREAD = 0.05


def errors_by_sweep(train: DataFrame, test: DataFrame, config: Settings) -> DataFrame:
    """Return ``sweep, loss, train_rmse, test_rmse`` for each of ``config.sweeps`` sweeps.

    Training metrics are a by-product of the normal equations, and all sweeps are scored in one pass
    over the test ratings, so tracking adds little overhead. The result contains no ids, so the
    sweeps shuffle and store dense integer indices instead of the much longer string ids.
    """
    dictionaries = split_dictionary(build_dictionary(train))
    columns = ["stars", *(f"{side.number} AS {side.key}" for side in Side)]
    train, test = (
        with_id_indices(df, dictionaries).selectExpr(*columns) for df in (train, test)
    )
    initial_users = dictionaries[Side.USER].withColumn(
        "vector", initial_vector(config, "id")
    )
    users = initial_users.selectExpr("id_no AS id", "vector")
    models = []
    with CachedRatingMatrix(aggregate_cells(train)) as matrix:
        for _ in range(config.sweeps):
            users, businesses = run_sweep(matrix, ExplicitLoss.of(config), users)
            models.append(FactorModel(users, businesses, config))

    user_dfs = (
        model.users.withColumn(VARIANT, F.lit(i)) for i, model in enumerate(models)
    )
    by_sweep = reduce(DataFrame.union, user_dfs).groupBy(VARIANT)
    train_metrics = by_sweep.agg(
        F.sum("loss").alias("loss"),
        F.sqrt(F.sum("squared_error") / F.sum("n_ratings")).alias("train_rmse"),
    )
    predictions = ModelFamily.of(models).predict(test)
    test_metrics = predictions.groupBy(VARIANT).agg(rmse().alias("test_rmse"))
    sweeps = train.sparkSession.range(config.sweeps).selectExpr(f"int(id) AS {VARIANT}")
    metrics = sweeps.join(train_metrics, VARIANT, "left").join(
        test_metrics, VARIANT, "left"
    )
    return metrics.selectExpr(
        f"{VARIANT} + 1 AS sweep", "loss", "train_rmse", "test_rmse"
    )


def fit_until_converged(
    ratings: DataFrame,
    store: VersionedStore,
    config: Settings = Settings(),
    tolerance: float = 0.0095,
    max_sweeps: int = 200,
) -> FactorModel:
    """Train until the relative decrease in loss per sweep falls below ``tolerance``.

    Each sweep is checkpointed as a version in ``store``, with the loss history as metadata. A rerun
    resumes from the latest checkpoint for up to ``max_sweeps`` more sweeps. If the ratings have
    changed, a new run starts in the same store. The final model comes from the second-to-last
    sweep, as the last one only confirms convergence.
    """
    latest = store.latest()
    fingerprint = ratings_fingerprint(ratings)
    if (
        latest
        and replace(FactorModel.load(latest).settings, sweeps=config.sweeps) != config
    ):
        raise ValueError(f"{store.path} holds a run with other settings than {config}")
    if latest and latest.facts.get("ratings") != fingerprint:
        logger.info("the ratings have changed since %s; starting over", latest.name)
        latest = None
    if latest and latest.label == FINAL_LABEL:
        return FactorModel.load(latest)

    sweep_limit = len(_get_loss_history(latest)) + max_sweeps
    with CachedRatingMatrix(aggregate_cells(ratings)) as matrix:
        while not _has_converged(_get_loss_history(latest), tolerance):
            if len(_get_loss_history(latest)) >= sweep_limit:
                raise RuntimeError(
                    f"no convergence in {max_sweeps} sweeps; a rerun continues"
                )
            latest = _save_next_sweep(matrix, config, store, latest, fingerprint)
    converged = FactorModel.load(store.versions()[-2])
    saved = converged.save(
        store, FINAL_LABEL, losses=_get_loss_history(latest)[:-1], ratings=fingerprint
    )
    return FactorModel.load(saved)


def _save_next_sweep(
    matrix: RatingMatrix,
    config: Settings,
    store: VersionedStore,
    previous: Version | None,
    fingerprint: str,
) -> Version:
    draft = store.draft(SWEEP_LABEL)
    initial_users = (
        previous.table(Side.USER.value)
        if previous
        else _balanced_initial_vector(matrix, config)
    )
    users, _ = run_sweep(matrix, ExplicitLoss.of(config), initial_users, draft)
    losses = [*_get_loss_history(previous), users.agg(F.sum("loss")).first()[0] or 0.0]
    logger.info("sweep %d: loss %.6g", len(losses), losses[-1])
    checkpoint_config = asdict(replace(config, sweeps=len(losses)))
    return draft.commit(settings=checkpoint_config, losses=losses, ratings=fingerprint)


def _balanced_initial_vector(matrix: RatingMatrix, config: Settings) -> Column:
    """Initialise factors near the best-fitting single vector shared by all ids.

    ALS rebalances user and business vector norms very slowly, and from widely scattered initial
    directions it can converge to a higher loss than that of the shared vector.
    """
    mean = matrix.cells.agg(F.sum("total") / F.sum("n")).first()[0] or 1.0
    direction = random_unit_vector("user_id", config.rank, config.seed, _INIT_SPREAD)
    return scale_vector(direction, mean**0.5)


def _get_loss_history(version: Version | None) -> list[float]:
    return version.facts["losses"] if version else []


def _has_converged(losses: list[float], tolerance: float) -> bool:
    return len(losses) > 1 and losses[-1] >= losses[-2] * (1 - tolerance)
