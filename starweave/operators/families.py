"""Fit and score multiple models in the same number of passes over the ratings as a single model.

Each id's vectors for all models are packed into one map column. A rating is joined and shuffled
once, and is exploded to one row per model only inside the task that aggregates those rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.concurrency import run_concurrently
from starweave.functions.vectors import dot
from starweave.operators.factorization import build_rating_matrix, initial_vector
from starweave.operators.losses import ExplicitLoss
from starweave.operators.model import FactorModel, Settings
from starweave.operators.skew import lookup, lookup_reading_once
from starweave.sides import Side
from starweave.sources.scratch import materialize

VARIANT = "variant"


@dataclass(frozen=True)
class ModelFamily:
    """A collection of models indexed by a zero-based ``variant``.

    Both tables are materialized with columns ``id, vectors``, where ``vectors`` maps each variant
    trained on the id to its factor vector. Vectors of lower-rank models are zero-padded.
    """

    users: DataFrame
    businesses: DataFrame
    rank: int

    @classmethod
    def of(cls, models: Sequence[FactorModel]) -> ModelFamily:
        """Combine separately fitted models of the same rank."""

        def merge_factors(side: Side) -> DataFrame:
            tables = (
                model.table(side).selectExpr("id", "vector", f"{variant} AS {VARIANT}")
                for variant, model in enumerate(models)
            )
            return _pack(reduce(DataFrame.union, tables))

        tables = run_concurrently(
            models[0].users.sparkSession, *(partial(merge_factors, x) for x in Side)
        )
        return cls(*tables, models[0].settings.rank)

    def vectors(self, side: Side) -> DataFrame:
        """Return one side's factors as ``id, variant, vector`` rows."""
        table = self.users if side is Side.USER else self.businesses
        return table.select("id", F.explode("vectors").alias(VARIANT, "vector"))

    def predict(
        self, ratings: DataFrame, *, like: DataFrame | None = None
    ) -> DataFrame:
        """Add ``variant`` and ``prediction``, with one row per rating and model that can score it.

        See :meth:`FactorModel.predict` for ``like`` and the join order.
        """
        tables = {
            "business_id": self.businesses.toDF("business_id", "of_business"),
            "user_id": self.users.toDF("user_id", "of_user"),
        }
        join = lookup_reading_once if like is None else partial(lookup, like=like)
        exploded = F.explode("of_user").alias(VARIANT, "vector")
        joined = join(ratings, tables).select("*", exploded)
        score = dot(F.col("vector"), F.col("of_business")[F.col(VARIANT)], self.rank)
        scored = joined.select(*ratings.columns, VARIANT, score.alias("prediction"))
        return scored.filter("prediction IS NOT NULL")


def can_fit_together(variants: Sequence[Settings]) -> bool:
    """Return whether all variants use explicit feedback and share ``sweeps`` and ``nonnegative``."""
    all_explicit = not any(variant.implicit for variant in variants)
    return (
        all_explicit
        and len({(variant.sweeps, variant.nonnegative) for variant in variants}) == 1
    )


def fit_family(
    ratings: DataFrame, variants: Sequence[Settings], train_filter: Column | None = None
) -> ModelFamily:
    """Fit one model per config in ``variants``.

    ``train_filter`` selects each model's training set. It is a predicate on ``variant`` and the
    ratings' ``part`` column.
    """
    if not can_fit_together(variants):
        raise ValueError(f"these models can't be fitted together: {list(variants)}")
    largest = max(variants, key=lambda variant: variant.rank)
    reg_params = ", ".join(f"{variant.reg!r}D" for variant in variants)
    loss = ExplicitLoss(
        largest.rank, f"array({reg_params})[{VARIANT}]", largest.nonnegative, [VARIANT]
    )

    def solve_factors(joined: DataFrame, side: Side) -> DataFrame:
        training = joined if train_filter is None else joined.filter(train_filter)
        return _pack(loss.best_vectors(training, side))

    with build_rating_matrix(
        ratings, largest, *([] if train_filter is None else ["part"])
    ) as matrix:

        def run_half_sweep(fixed_factors: DataFrame, side: Side) -> DataFrame:
            packed = matrix.join(
                side.other, fixed_factors.withColumnRenamed("id", side.other.key)
            )
            exploded = F.explode("vectors").alias(VARIANT, "partner")
            return solve_factors(
                matrix.gather(packed, side).select("*", exploded), side
            )

        initial_cells = _with_initial_vectors(
            matrix.layout(Side.BUSINESS), variants, largest.rank
        )
        businesses = solve_factors(initial_cells, Side.BUSINESS)
        for _ in range(largest.sweeps - 1):
            businesses = run_half_sweep(
                run_half_sweep(businesses, Side.USER), Side.BUSINESS
            )
        return ModelFamily(
            run_half_sweep(businesses, Side.USER), businesses, largest.rank
        )


def _with_initial_vectors(
    cells: DataFrame, variants: Sequence[Settings], rank: int
) -> DataFrame:
    """Explode each cell by ``variant`` and add the user's initial vector as ``partner``.

    Most models in an experiment share an initialisation, so each distinct one is computed once.
    """
    init_configs = [Settings(rank=x.rank, start=x.start, seed=x.seed) for x in variants]
    distinct = list(dict.fromkeys(init_configs))
    padded = [
        F.concat(initial_vector(x), F.expr(f"array_repeat(0D, {rank - x.rank})"))
        for x in distinct
    ]
    init_index = F.posexplode(F.lit([distinct.index(x) for x in init_configs])).alias(
        VARIANT, "which"
    )
    exploded = cells.withColumn("starts", F.array(*padded)).select("*", init_index)
    return exploded.withColumn("partner", F.expr("starts[which]"))


def _pack(vectors: DataFrame) -> DataFrame:
    vector_map = F.expr(
        f"map_from_entries(collect_list(struct({VARIANT}, vector))) AS vectors"
    )
    return materialize(vectors.groupBy("id").agg(vector_map))
