"""ALS half-sweep solvers for each supported loss function.

Each loss takes cells joined to the other side's factors (the ``partner`` column) and solves for
the optimal vector of every id on one side. This is a single aggregation, so it also works on
streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.ridge import components
from starweave.operators.model import Settings
from starweave.operators.regression import NormalEquations, compute_gram_matrix
from starweave.sides import Side

_MODEL_COLUMNS = ("id", "n_ratings", "total_stars / n_ratings AS mean_stars", "vector")


class Loss(Protocol):
    """An objective function minimised by ALS."""

    def best_vectors(
        self, joined: DataFrame, side: Side, fixed_factors: DataFrame
    ) -> DataFrame:
        """Solve for one side's factors given ``fixed_factors``, the other side's full table."""


@dataclass(frozen=True)
class ExplicitLoss:
    """Squared rating error plus a per-rating L2 penalty on both vectors, weighted by ``reg``.

    ``reg`` is a SQL expression and may reference ``keys``, the columns that identify a model when
    several are fitted together. The output includes per-id ``squared_error`` and ``loss``; summing
    them over the side solved last gives the model's totals.
    """

    rank: int
    reg: str
    nonnegative: bool = False
    keys: Sequence[str] = ()

    @classmethod
    def of(cls, settings: Settings) -> ExplicitLoss:
        """Create the loss for a single explicit-feedback model."""
        if settings.implicit:
            raise ValueError("this operation needs a model of explicit ratings")
        return cls(settings.rank, f"{settings.reg!r}D", settings.nonnegative)

    def best_vectors(
        self, joined: DataFrame, side: Side, fixed_factors: DataFrame | None = None
    ) -> DataFrame:
        ridge = f"{self.reg} * n_ratings"
        totals = {"squares": "squares"}
        equations = NormalEquations(
            "partner", self.rank, "n", "total", ridge, totals, self.nonnegative
        )
        squared_norm = " + ".join(f"{x} * {x}" for x in components("vector", self.rank))
        return _solve_per_id(equations, joined, side, self.keys).selectExpr(
            *self.keys,
            *_MODEL_COLUMNS,
            f"greatest(squares - gain - {ridge} * ({squared_norm}), 0D) AS squared_error",
            f"squares - gain + {self.reg} * trace AS loss",
        )


@dataclass(frozen=True)
class ImplicitLoss:
    """Confidence-weighted squared error over all pairs, with target 1 if rated and 0 otherwise.

    Unrated pairs are never generated. They contribute through the Gram matrix of the fixed factors,
    which all ids share (Hu, Koren and Volinsky, 2008). Cells must be aggregated to one row per
    user-business pair.
    """

    settings: Settings

    def best_vectors(
        self, joined: DataFrame, side: Side, fixed_factors: DataFrame
    ) -> DataFrame:
        rank = self.settings.rank
        confidence = f"{self.settings.alpha!r}D * total"
        equations = NormalEquations(
            *("partner", rank, confidence, f"(1 + {confidence})"),
            ridge=f"{self.settings.reg!r}D * n_partners",
            totals={"n_partners": "1"},
            nonnegative=self.settings.nonnegative,
            shared=compute_gram_matrix(fixed_factors, rank),
        )
        return _solve_per_id(equations, joined, side).selectExpr(
            *_MODEL_COLUMNS, "n_partners"
        )


@dataclass(frozen=True)
class OffsetLoss:
    """Squared error of ``mean + user bias + business bias + dot(user factors, business factors)``.

    The L2 penalty doesn't scale with the rating count, so ids with few ratings shrink to the mean.
    Vectors are ``[factors..., bias, 1]`` for users and ``[factors..., 1, mean + bias]`` for
    businesses, with ``n_tastes`` latent factors each. This makes the prediction a plain dot
    product, as for any other model.
    """

    n_tastes: int
    ridge: float
    mean: float

    def best_vectors(
        self, joined: DataFrame, side: Side, fixed_factors: DataFrame
    ) -> DataFrame:
        bias = f"vector[{self.n_tastes}]"
        if side is Side.USER:
            baseline = f"partner[{self.n_tastes + 1}]"
            bias_terms = [bias, "1D"]
        else:
            baseline = f"({self.mean!r}D + partner[{self.n_tastes}])"
            bias_terms = ["1D", f"{self.mean!r}D + {bias}"]
        features = [*components("partner", self.n_tastes), "1D"]
        with_features = joined.selectExpr(
            "*", f"array({', '.join(features)}) AS features"
        )
        target = f"(total - n * {baseline})"
        equations = NormalEquations(
            "features", len(features), "n", target, f"{self.ridge!r}D"
        )
        vector = F.expr(
            f"array({', '.join([*components('vector', self.n_tastes), *bias_terms])})"
        )
        solved = _solve_per_id(equations, with_features, side)
        return solved.withColumn("vector", vector).selectExpr(*_MODEL_COLUMNS)


def _solve_per_id(
    equations: NormalEquations, joined: DataFrame, side: Side, keys: Sequence[str] = ()
) -> DataFrame:
    totals = {"n_ratings": "n", "total_stars": "total", **equations.totals}
    with_id = joined.withColumn("id", F.col(side.key))
    return replace(equations, totals=totals).per_group(with_id, ["id", *keys])
