"""Mean and bias baselines to benchmark factor models against."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.concurrency import run_concurrently
from starweave.operators.matrix import CachedRatingMatrix, RatingMatrix, aggregate_cells
from starweave.operators.skew import lookup
from starweave.sides import Side
from starweave.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

logger = logging.getLogger(__name__)


def mean_stars(ratings: DataFrame) -> float | None:
    """Return the global mean rating, or ``None`` if there are no ratings."""
    return ratings.agg(F.avg("stars")).first()[0]


def with_training_means(
    test: DataFrame, train: DataFrame, keep_cold: bool = False
) -> DataFrame:
    """Add ``user_mean_stars`` and ``business_mean_stars``, each id's mean training rating.

    Rows with a cold-start id (absent from ``train``) are dropped, or get a null with ``keep_cold``.
    """

    def compute_means(side: Side) -> tuple[str, DataFrame]:
        mean = F.avg("stars").alias(f"{side.value}_mean_stars")
        return side.key, materialize(train.groupBy(side.key).agg(mean))

    means = dict(
        run_concurrently(
            train.sparkSession, *(partial(compute_means, side) for side in Side)
        )
    )
    return lookup(test, means, "left" if keep_cold else "inner")


def fit_offsets(
    ratings: DataFrame,
    damping: float = 5.0,
    tolerance: float = 1e-7,
    max_steps: int = 500,
) -> DataFrame:
    """Fit the bias model ``mean + user offset + business offset``.

    Returns ``side, id, n_ratings, expected_stars``. The offsets minimise the squared error with an
    L2 penalty weighted by ``damping``, and each is accurate to within ``tolerance`` stars. User
    offsets have a closed form given the business offsets, which leaves a linear system over the
    businesses. Preconditioned conjugate gradient solves it in a number of passes that is nearly
    independent of the data, whereas alternating updates converge slowly when a highly active user
    rates a popular business.
    """
    if not damping > 0:
        raise ValueError(f"damping must be positive, not {damping}")
    mean = mean_stars(ratings) or 0.0
    centred = aggregate_cells(ratings).selectExpr(
        "user_id", "business_id", "n", f"total - n * {mean!r}D AS excess"
    )
    with CachedRatingMatrix(centred) as matrix:
        system = _OffsetSystem(matrix, damping)
        businesses = system.solve(tolerance, max_steps)
        users = materialize(system.users_given(businesses))
    side_dfs = [
        df.selectExpr(
            f"'{side.value}' AS side",
            "id",
            "n_ratings",
            f"{mean!r}D + offset AS expected_stars",
        )
        for side, df in zip(
            Side, (users, businesses.withColumnRenamed("business_id", "id"))
        )
    ]
    return side_dfs[0].unionByName(side_dfs[1])


class _OffsetSystem:
    """The linear system for the business offsets, with the user offsets eliminated."""

    def __init__(self, matrix: RatingMatrix, damping: float):
        self._matrix = matrix
        self._damping = f"{damping!r}D"

    def solve(self, tolerance: float, max_steps: int) -> DataFrame:
        """Solve with Chronopoulos-Gear conjugate gradient, which needs one pass per step."""
        materialized = state = self._initial_state()
        alpha = prev_gamma = None
        for step in range(max_steps):
            state, metrics = materialize_with_metrics(
                self._with_response(state),
                progress=F.expr("sum(residual * residual / diagonal)"),
                curvature=F.expr("sum(response * residual / diagonal)"),
                # The system is diagonally dominant, so this bounds the error of every offset.
                error=F.expr("coalesce(max(abs(residual) / row_sum), 0D)"),
            )
            drop_materialized(materialized)
            materialized = state
            logger.info("offsets, step %d: error at most %.3g", step, metrics["error"])
            if metrics["error"] <= tolerance:
                return state
            gamma = metrics["progress"]
            beta = gamma / prev_gamma if step else 0.0
            alpha = gamma / (
                metrics["curvature"] - (beta * gamma / alpha if step else 0.0)
            )
            state = self._advance(state, beta, alpha)
            prev_gamma = gamma
        raise RuntimeError(
            f"the offsets did not reach {tolerance} in {max_steps} steps"
        )

    def users_given(self, businesses: DataFrame) -> DataFrame:
        """Compute ``id, n_ratings, offset`` for each user from the business offsets."""
        joined = self._matrix.join(
            Side.BUSINESS, businesses.select("business_id", "offset")
        )
        return joined.groupBy(F.col("user_id").alias("id")).agg(
            F.sum("n").alias("n_ratings"),
            F.expr(f"sum(excess - n * offset) / (sum(n) + {self._damping}) AS offset"),
        )

    def _initial_state(self) -> DataFrame:
        users = self._matrix.cells.groupBy("user_id").agg(
            F.expr("sum(n) AS user_n"),
            F.expr("sum(excess) AS user_excess"),
            F.expr(f"1 / (sum(n) + {self._damping}) AS share"),
        )
        state = (
            self._matrix.join(Side.USER, users)
            .groupBy("business_id")
            .agg(
                F.expr("sum(n) AS n_ratings"),
                F.expr("sum(excess - n * share * user_excess) AS residual"),
                F.expr(f"{self._damping} + sum(n - n * share * n) AS diagonal"),
                F.expr(f"{self._damping} + sum(n - n * share * user_n) AS row_sum"),
            )
        )
        zeros = ("0D AS offset", "0D AS direction", "0D AS direction_response")
        return materialize(state.selectExpr("*", *zeros))

    def _with_response(self, state: DataFrame) -> DataFrame:
        """Add ``response``: the product of the system matrix and the preconditioned residual."""
        preconditioned = state.selectExpr("business_id", "residual / diagonal AS probe")
        users = (
            self._matrix.join(Side.BUSINESS, preconditioned)
            .groupBy("user_id")
            .agg(F.expr(f"sum(n * probe) / (sum(n) + {self._damping}) AS absorbed"))
        )
        corrections = (
            self._matrix.join(Side.USER, users)
            .groupBy("business_id")
            .agg(F.expr("sum(n * absorbed) AS echo"))
        )
        matvec = F.expr(f"(n_ratings + {self._damping}) * residual / diagonal - echo")
        return (
            corrections.join(state, "business_id")
            .withColumn("response", matvec)
            .drop("echo")
        )

    @staticmethod
    def _advance(state: DataFrame, beta: float, alpha: float) -> DataFrame:
        direction = f"(residual / diagonal + {beta!r}D * direction)"
        direction_matvec = f"(response + {beta!r}D * direction_response)"
        return state.selectExpr(
            *("business_id", "n_ratings", "diagonal", "row_sum"),
            f"offset + {alpha!r}D * {direction} AS offset",
            f"residual - {alpha!r}D * {direction_matvec} AS residual",
            f"{direction} AS direction",
            f"{direction_matvec} AS direction_response",
        )
