"""Per-group ridge regression using plain SQL expressions.

A group's normal equations are sums over its rows, so partial aggregation reduces a group of any
size to a few values before the shuffle. Solving them is a short chain of arithmetic that stays
within Spark codegen. Both parts are built as SQL strings because they grow with the rank, and
passing Spark one expression to parse is far cheaper than making hundreds of ``Column`` calls.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def components(vector_col: str, rank: int) -> list[str]:
    """Return a SQL expression per component of a vector column, for use as regression features."""
    return [f"{vector_col}[{axis}]" for axis in range(rank)]


def gram_sums(features: Sequence[str], weight: str = "1") -> list[Column]:
    """Build the ``gram_i_j`` aggregates for the upper triangle of the weighted Gram matrix."""
    return [
        F.expr(f"sum({weight} * {features[i]} * {features[j]}) AS gram_{i}_{j}")
        for i, j in combinations_with_replacement(range(len(features)), 2)
    ]


def moment_sums(features: Sequence[str], target: str) -> list[Column]:
    """Build the ``moment_i`` aggregates: the sum of each feature times the pre-weighted target."""
    return [
        F.expr(f"sum({target} * {x}) AS moment_{i}") for i, x in enumerate(features)
    ]


def solve(
    sums_df: DataFrame, rank: int, ridge: str, nonnegative: bool = False
) -> DataFrame:
    """Solve each row's normal equations, with ``ridge`` added to the diagonal, into ``vector``.

    Also adds ``gain``, the reduction in penalised loss relative to the zero vector. The nonnegative
    solution is the unconstrained solution over some subset of the features, so it is found exactly
    by solving every subset and keeping the feasible solution with the highest gain.
    """
    subset_sizes = range(1, rank + 1) if nonnegative else [rank]
    steps: list[str] = []
    solutions = []
    for axes in (
        subset for size in subset_sizes for subset in combinations(range(rank), size)
    ):
        coefs = _append_elimination_steps(axes, ridge, steps)
        gain = " + ".join(f"moment_{axis} * {coefs[axis]}" for axis in axes)
        if nonnegative:
            gain = f"if({' AND '.join(f'{coefs[axis]} >= 0' for axis in axes)}, {gain}, -1D)"
        solutions.append(
            _solution_sql(gain, [coefs.get(axis, "0D") for axis in range(rank)])
        )
    if nonnegative:
        best_sql = (
            f"greatest({', '.join(solutions)}, {_solution_sql('0D', ['0D'] * rank)})"
        )
    else:
        best_sql = solutions[0]
    return sums_df.selectExpr("*", *steps, f"{best_sql} AS _best").select(
        *sums_df.columns, "_best.*"
    )


def _solution_sql(gain: str, coefs: Sequence[str]) -> str:
    return f"struct({gain} AS gain, array({', '.join(coefs)}) AS vector)"


def _append_elimination_steps(
    axes: Sequence[int], ridge: str, steps: list[str]
) -> dict[int, str]:
    """Append Gaussian elimination over ``axes`` to ``steps``; return the coefficient column names.

    A positive ridge penalty makes the matrix positive definite, so no pivoting is needed.
    """

    def add_step(expression: str) -> str:
        alias = f"_step_{len(steps)}"
        steps.append(f"{expression} AS {alias}")
        return alias

    matrix = {
        (i, j): f"(gram_{i}_{j} + {ridge})" if i == j else f"gram_{i}_{j}"
        for i, j in combinations_with_replacement(axes, 2)
    }
    rhs = {axis: f"moment_{axis}" for axis in axes}
    for pivot, row in combinations(axes, 2):
        ratio = f"{matrix[pivot, row]} / {matrix[pivot, pivot]}"
        rhs[row] = add_step(f"{rhs[row]} - {ratio} * {rhs[pivot]}")
        for column in (axis for axis in axes if axis >= row):
            matrix[row, column] = add_step(
                f"{matrix[row, column]} - {ratio} * {matrix[pivot, column]}"
            )

    coefs: dict[int, str] = {}
    for row in reversed(axes):
        solved_terms = "".join(
            f" - {matrix[row, column]} * {coef}" for column, coef in coefs.items()
        )
        coefs[row] = add_step(f"({rhs[row]}{solved_terms}) / {matrix[row, row]}")
    return coefs
