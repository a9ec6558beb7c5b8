"""Alternating least squares (ALS) implemented with joins and aggregations.

A sweep is one ALS iteration. Each half-sweep joins the ratings to one side's factors and aggregates
the normal equations for the other side. Partial aggregation runs before the shuffle, so even a
business with a third of all ratings causes no task skew. MLlib's solver would keep all ratings of
an id in one block, and it doesn't support warm starts. All ranks use the same initialisation and
loss.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.draws import md5_vector, random_unit_vector
from starweave.operators.losses import ImplicitLoss, Loss, OffsetLoss, ExplicitLoss
from starweave.operators.matrix import (
    CachedRatingMatrix,
    RatingMatrix,
    aggregate_cells,
    ratings_to_cells,
)
from starweave.operators.model import DEFAULT_SEED, FactorModel, Settings
from starweave.sides import Side
from starweave.sources.scratch import drop_materialized, materialize
from starweave.sources.store import Draft, VersionedStore

# A model's (user factors, business factors).
FactorTables = tuple[DataFrame, DataFrame]
# Partition count for each side's factor table; None leaves the choice to Spark.
BlocksBySide = Mapping[Side, int | None]

# Large enough to make the initial vectors of a model with offsets effectively isotropic.
_ISOTROPIC_SPREAD = 1000.0


def initial_vector(settings: Settings, id_col: str = "user_id") -> Column:
    """Derive the initial factor vector from the id alone, so the first half-sweep needs no join.

    All components are positive, like the ratings. This gives a usable model after one sweep,
    whereas random signs would leave most predictions near zero.
    """
    if settings.start == "digest":
        return md5_vector(id_col, settings.rank)
    return random_unit_vector(id_col, settings.rank, settings.seed)


def fit(
    ratings: DataFrame, settings: Settings = Settings(), draft: Draft | None = None
) -> FactorModel:
    """Fit an ALS model to ratings with columns ``user_id, business_id, stars``.

    Pass ``draft`` to write the final factors directly to it and avoid a copy when saving.
    """
    loss = ImplicitLoss(settings) if settings.implicit else ExplicitLoss.of(settings)
    with build_rating_matrix(ratings, settings) as matrix:
        blocks = {
            Side.USER: settings.user_blocks,
            Side.BUSINESS: settings.business_blocks,
        }
        factors = _run_sweeps(
            matrix, loss, initial_vector(settings), settings.sweeps, draft, blocks
        )
    return FactorModel(*factors, settings)


def load_or_fit(
    store: VersionedStore,
    label: str,
    ratings: DataFrame,
    settings: Settings = Settings(),
) -> FactorModel:
    """Load the latest model saved under ``label``, fitting and saving one if none exists."""
    version = store.latest(label)
    if version is None:
        draft = store.draft(label)
        version = fit(ratings, settings, draft).commit(draft)
    return FactorModel.load(version)


def fit_with_offsets(
    ratings: DataFrame,
    global_mean: float,
    n_factors: int = 2,
    ridge: float = 4.0,
    sweeps: int = 5,
    seed: int = DEFAULT_SEED,
) -> FactorModel:
    """Jointly fit latent factors and bias terms (offsets from ``global_mean``).

    This is the more accurate model for displaying predicted star ratings.
    """
    with CachedRatingMatrix(aggregate_cells(ratings)) as matrix:
        latent_factors = random_unit_vector(
            "user_id", n_factors, seed, _ISOTROPIC_SPREAD
        )
        init_vector = F.concat(latent_factors, F.lit([0.0, 1.0]))
        factors = _run_sweeps(
            matrix, OffsetLoss(n_factors, ridge, global_mean), init_vector, sweeps
        )
    return FactorModel(*factors, Settings(rank=n_factors + 2, sweeps=sweeps, seed=seed))


def rename_factors_for_join(factors: DataFrame, side: Side) -> DataFrame:
    """Select ``id`` as the side's join key and ``vector`` as ``partner`` for joining to cells."""
    return factors.selectExpr(f"id AS {side.key}", "vector AS partner")


def build_rating_matrix(
    ratings: DataFrame, settings: Settings, *extra_keys: str
) -> RatingMatrix:
    """Build the cheapest matrix representation for a fit, retaining the ``extra_keys`` columns."""
    if settings.sweeps == 1 and not settings.implicit:
        projected = ratings.select("user_id", "business_id", "stars", *extra_keys)
        return RatingMatrix(ratings_to_cells(projected).drop("stars"))
    return CachedRatingMatrix(aggregate_cells(ratings, *extra_keys))


def run_sweep(
    matrix: RatingMatrix,
    loss: Loss,
    users: DataFrame | Column,
    draft: Draft | None = None,
    blocks: BlocksBySide | None = None,
) -> FactorTables:
    """Run one ALS iteration: solve for the business factors, then the user factors.

    ``users`` is either the current materialized user factors or an expression that initialises
    them from ``user_id``.
    """

    def write_factors(factors: DataFrame, side: Side) -> DataFrame:
        if blocks and blocks[side]:
            factors = factors.repartition(blocks[side], "id")
        return draft.write(side.value, factors) if draft else materialize(factors)

    if isinstance(users, Column):
        joined = matrix.cells.withColumn("partner", users)
        users = matrix.cells.select("user_id").distinct().withColumn("vector", users)
    else:
        joined = matrix.join(Side.USER, rename_factors_for_join(users, Side.USER))
    businesses = write_factors(
        loss.best_vectors(joined, Side.BUSINESS, users), Side.BUSINESS
    )
    matrix.learn_counts(Side.BUSINESS, businesses)
    return (
        write_factors(_solve_user_factors(matrix, loss, businesses), Side.USER),
        businesses,
    )


def fit_users(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Solve for the factors of every user who rated at least one business in the model."""
    matrix = RatingMatrix(ratings_to_cells(ratings))
    return _solve_user_factors(
        matrix, ExplicitLoss.of(model.settings), model.businesses
    )


def fold_in(ratings: DataFrame, model: FactorModel) -> FactorModel:
    """Add unseen users from ``ratings``, flagged ``is_new``, leaving existing factors unchanged."""
    new_users = fit_users(ratings, model).join(model.users, "id", "left_anti")
    users = model.users.withColumn("is_new", F.lit(False)).unionByName(
        new_users.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    return replace(model, users=users)


def with_warm_start_vectors(
    ids: DataFrame, model: FactorModel, side: Side
) -> DataFrame:
    """Add ``start_vector`` from the model; unseen ids (``is_new``) get a seeded random vector."""
    saved = model.table(side).selectExpr("id", "vector AS start_vector")
    fallback = random_unit_vector("id", model.settings.rank, model.settings.seed)
    return ids.join(saved, "id", "left").withColumns(
        {
            "is_new": F.isnull("start_vector"),
            "start_vector": F.coalesce("start_vector", fallback),
        }
    )


def continue_fit(
    ratings: DataFrame, model: FactorModel, draft: Draft | None = None
) -> FactorModel:
    """Warm-start from ``model`` and run one sweep over ``ratings``, which may have unseen ids."""
    ids = ratings.selectExpr("user_id AS id").distinct()
    users = with_warm_start_vectors(ids, model, Side.USER).selectExpr(
        "id", "start_vector AS vector"
    )
    matrix = RatingMatrix(ratings_to_cells(ratings))
    loss = ExplicitLoss.of(model.settings)
    settings = replace(model.settings, sweeps=model.settings.sweeps + 1)
    return FactorModel(*run_sweep(matrix, loss, materialize(users), draft), settings)


def _run_sweeps(
    matrix: RatingMatrix,
    loss: Loss,
    init_vector: Column,
    n_sweeps: int,
    draft: Draft | None = None,
    blocks: BlocksBySide | None = None,
) -> FactorTables:
    users, factors = init_vector, ()
    for remaining in reversed(range(n_sweeps)):
        previous = factors
        factors = run_sweep(matrix, loss, users, None if remaining else draft, blocks)
        users = factors[0]
        drop_materialized(*previous)
    return factors


def _solve_user_factors(
    matrix: RatingMatrix, loss: Loss, businesses: DataFrame
) -> DataFrame:
    joined = matrix.join_for_users(rename_factors_for_join(businesses, Side.BUSINESS))
    return loss.best_vectors(joined, Side.USER, businesses)
