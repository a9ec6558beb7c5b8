"""Jobs that train, save and incrementally update models.

Every job here returns one row per ``side`` and ``id``. The jobs that save a model commit it
to a :class:`~starweave.sources.store.VersionedStore` in ``out_dir``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.vectors import to_float_vector, norm
from starweave.operators.baselines import fit_offsets
from starweave.operators.convergence import fit_until_converged
from starweave.operators.factorization import (
    continue_fit,
    fit,
    fold_in,
    load_or_fit,
    with_warm_start_vectors,
)
from starweave.operators.indexing import assign_id_indices
from starweave.operators.metrics import squared_errors_by_id
from starweave.operators.model import DEFAULT_SEED, FactorModel, Settings, union_sides
from starweave.operators.peers import impute_cold_start_vectors
from starweave.operators.splits import DEFAULT_CUTOFF, split_by_delivery
from starweave.sides import Side
from starweave.sources.scratch import frees_intermediates, resolve_output_dir
from starweave.sources.store import VersionedStore
from starweave.sources.tables import read_ratings, read_table

_VECTORS = ("side", "id", "n_ratings", "vector")


@frees_intermediates
def fit_explicit_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Factorise all ratings with fixed hyperparameters; save the model and its dictionaries."""
    draft = VersionedStore(spark, resolve_output_dir(spark, out_dir)).draft("model")
    model = fit(read_ratings(spark, data_dir), settings, draft)
    draft.write(
        "dictionary",
        assign_id_indices(model.vectors().select("side", "id", "n_ratings")),
    )
    model.commit(draft)
    return model.vectors().select(*_VECTORS)


@frees_intermediates
def fit_wide_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(rank=16, start="digest"),
) -> DataFrame:
    """Factorise all ratings at a high rank with reproducible initialisation, and save the model.

    Each id's ``loss`` is its total squared error under the final model plus its own L2 penalty.
    """
    ratings = read_ratings(spark, data_dir).select("user_id", "business_id", "stars")
    draft = VersionedStore(spark, resolve_output_dir(spark, out_dir)).draft("model")
    model = fit(ratings, settings, draft)
    model.commit(draft)
    errors = squared_errors_by_id(model.predict(ratings, like=ratings))
    penalty = settings.reg * F.col("n_ratings") * norm(F.col("vector")) ** 2
    with_errors = model.vectors().select(*_VECTORS).join(errors, ["side", "id"])
    return with_errors.select(
        *_VECTORS, (F.col("squared_error") + penalty).alias("loss")
    )


@frees_intermediates
def fit_nonnegative_factors(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a rank-2 nonnegative model on all ratings, as used in the grid search."""
    settings = Settings(rank=2, nonnegative=True, seed=seed)
    return fit(read_ratings(spark, data_dir), settings).vectors().select(*_VECTORS)


@frees_intermediates
def fit_implicit_factors(
    spark: SparkSession, data_dir: str, alpha: float = 1.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit an implicit-feedback model, using star ratings as confidence weights."""
    model = fit(
        read_ratings(spark, data_dir), Settings(implicit=True, alpha=alpha, seed=seed)
    )
    return model.vectors().select("side", "id", "n_partners", "vector")


@frees_intermediates
def fit_factors_until_converged(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    max_sweeps: int = 200,
) -> DataFrame:
    """Train until an iteration improves the fit by less than 1%.

    Each run stops after at most ``max_sweeps`` new iterations. A rerun resumes from the last
    checkpoint, or starts from scratch if the ratings have changed.
    """
    store = VersionedStore(spark, resolve_output_dir(spark, out_dir))
    ratings = read_ratings(spark, data_dir)
    model = fit_until_converged(
        ratings, store, Settings(seed=seed), max_sweeps=max_sweeps
    )
    return model.vectors().select(*_VECTORS)


@frees_intermediates
def fit_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline model with a bias term for each user and each business."""
    return fit_offsets(read_ratings(spark, data_dir))


@frees_intermediates
def fold_in_new_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Fold users first seen on or after ``cutoff`` into the saved model without retraining."""
    earlier, later = split_by_delivery(read_ratings(spark, data_dir), cutoff)
    store = VersionedStore(spark, resolve_output_dir(spark, out_dir))
    base_model = load_or_fit(store, f"before-{cutoff}", earlier)
    new_model = FactorModel.load(fold_in(later, base_model).save(store, "folded-in"))
    vectors = new_model.vectors().fillna(False, "is_new")
    return vectors.select("side", "id", "is_new", "n_ratings", "vector")


@frees_intermediates
def refresh_model_warm_start(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Warm-start from the ``cutoff`` model, iterate once on all ratings, and save a new version."""
    ratings = read_ratings(spark, data_dir)
    store = VersionedStore(spark, resolve_output_dir(spark, out_dir))
    base_model = load_or_fit(
        store, f"before-{cutoff}", split_by_delivery(ratings, cutoff)[0]
    )
    draft = store.draft("refreshed")
    new_model = continue_fit(ratings, base_model, draft)
    new_model.commit(draft)
    vectors = union_sides(
        *(
            with_warm_start_vectors(new_model.table(side), base_model, side)
            for side in Side
        )
    )
    return vectors.select(
        "side", "id", "is_new", "n_ratings", to_float_vector("start_vector"), "vector"
    )


@frees_intermediates
def place_unrated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each unrated business's vector as the mean over rated businesses sharing a category.

    ``source`` is ``model`` for rated ids, ``peers`` for vectors imputed this way, or ``overall``
    when no rated business shares a category.
    """
    model = fit(read_ratings(spark, data_dir))
    imputed = impute_cold_start_vectors(
        read_table(spark, data_dir, "businesses"), model
    )
    businesses = model.businesses.unionByName(imputed, allowMissingColumns=True)
    vectors = union_sides(model.users, businesses).fillna("model", "source")
    return vectors.select("side", "id", "source", "n_peers", "vector")
