"""Per-group ridge regression at any rank.

Normal equations are pre-aggregated map-side, so a group of any size shuffles one set of partial
sums per task. Low-rank equations are stored as columns and solved in generated code. High-rank ones
would need too many columns, so they are packed into arrays and solved in Arrow batches. The sums
grow quadratically with the rank, so a task shuffles a group's raw rows instead whenever those are
smaller. Both paths give the same solution.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starweave.functions.ridge import components, gram_sums, moment_sums, solve

# Normal equations need about rank ** 2 columns; nonnegative ones also need 2 ** rank solves.
MAX_COLUMN_RANK = 10
MAX_NONNEGATIVE_COLUMN_RANK = 4

_VALUES_PER_BATCH = 1 << 21

# Pickle this module's helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class NormalEquations:
    """The equations ``(sum(weight * x * x') + shared + ridge * I) v = sum(target * x)``.

    Attributes:
        features: name of the array column that holds ``x``.
        weight, target: SQL expressions evaluated per row.
        totals: extra SQL expressions to sum per group, by name. ``ridge`` may reference them.
        shared: row-major upper triangle of a matrix added to every group's Gram matrix.
    """

    features: str
    rank: int
    weight: str
    target: str
    ridge: str
    totals: Mapping[str, str] = field(default_factory=dict)
    nonnegative: bool = False
    shared: Sequence[float] = ()

    def per_group(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Solve each group and return its ``keys``, ``totals`` and solution ``vector``.

        Also returns the ``trace`` of the Gram matrix and the ``gain``, the reduction in loss
        relative to the zero vector.
        """
        max_column_rank = (
            MAX_NONNEGATIVE_COLUMN_RANK if self.nonnegative else MAX_COLUMN_RANK
        )
        # Only native Spark aggregations can keep the sums as streaming state.
        if self.rank <= max_column_rank or rows.isStreaming:
            return self._in_columns(rows, keys)
        return self._in_arrays(rows, keys)

    def _in_columns(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        features = components(self.features, self.rank)
        totals = [
            F.expr(f"sum({expr}) AS {name}") for name, expr in self.totals.items()
        ]
        equations = [
            *gram_sums(features, self.weight),
            *moment_sums(features, self.target),
        ]
        sums = rows.groupBy(*keys).agg(*totals, *equations)
        if self.shared:
            gram_cols = (f"gram_{i}_{j}" for i, j in zip(*np.triu_indices(self.rank)))
            sums = sums.withColumns(
                {c: F.col(c) + term for c, term in zip(gram_cols, self.shared)}
            )
        trace = " + ".join(f"gram_{dim}_{dim}" for dim in range(self.rank))
        solved = solve(sums, self.rank, self.ridge, self.nonnegative)
        return solved.selectExpr(
            *keys, *self.totals, "vector", "gain", f"{trace} AS trace"
        )

    def _in_arrays(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank = self.rank
        nonnegative = self.nonnegative
        shared = self.shared
        scalars = ", ".join([self.weight, self.target, *self.totals.values()])
        packed = rows.selectExpr(
            *keys, f"{self.features} || array({scalars})::array<double> sums"
        )
        n_totals = len(self.totals)
        partial_sums = _summed_in_tasks(
            packed, keys, rank, n_totals, _sums_width(rank, n_totals)
        )
        sums = _summed_in_tasks(partial_sums.repartition(*keys), keys, rank, n_totals)

        dtypes = rows.selectExpr(
            *(f"sum({x}) AS {name}" for name, x in self.totals.items())
        ).dtypes
        totals = [
            f"element_at(sums, {index - len(dtypes)})::{dtype} AS {name}"
            for index, (name, dtype) in enumerate(dtypes)
        ]
        equations = sums.selectExpr("*", *totals).selectExpr(
            "*", f"double({self.ridge}) AS ridge"
        )

        def solve_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, rank):
                solved = _solve_batch(batch, rank, nonnegative, shared)
                retained = batch.drop_columns(["sums", "ridge"])
                yield pa.record_batch(
                    dict(zip(retained.column_names, retained.columns)) | solved
                )

        solution_schema = StructType.fromDDL(
            "vector array<double>, gain double, trace double"
        )
        schema = StructType([*equations.drop("sums", "ridge").schema, *solution_schema])
        return equations.mapInArrow(solve_batches, schema)


def compute_gram_matrix(vectors: DataFrame, rank: int) -> list[float]:
    """Return the row-major upper triangle of the Gram matrix of the ``vector`` column."""
    if rank <= MAX_COLUMN_RANK:
        return [
            x or 0.0
            for x in vectors.agg(*gram_sums(components("vector", rank))).first()
        ]
    packed = vectors.selectExpr("0 AS key", "vector || array(1D, 0D) AS sums")
    partial_sums = _summed_in_tasks(packed, ["key"], rank).select(F.posexplode("sums"))
    sums = dict(partial_sums.groupBy("pos").sum("col").collect())
    return [sums.get(index, 0.0) for index in range(rank * (rank + 1) // 2)]


def _sums_width(rank: int, n_totals: int) -> int:
    return rank * (rank + 1) // 2 + rank + n_totals


def _summed_in_tasks(
    rows: DataFrame,
    keys: Sequence[str],
    rank: int,
    n_totals: int = 0,
    at_least: int = 0,
) -> DataFrame:
    """Aggregate ``sums`` by key within each partition.

    Keys whose rows in the partition hold fewer than ``at_least`` values pass through unchanged.
    A row's ``sums`` array holds either raw ``x, weight, target, totals`` values or partial sums;
    the two are distinguished by length.
    """
    width = _sums_width(rank, n_totals)

    def aggregate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        starts = _find_group_starts(batch, keys)
        is_large_group = np.add.reduceat(_get_sums_widths(batch), starts) >= at_least
        if not is_large_group.any():
            return batch
        row_mask = is_large_group.repeat(np.diff(starts, append=len(batch)))
        selected = batch.filter(row_mask)
        starts = _find_group_starts(selected, keys)
        summed = _with_sums(
            selected.take(starts),
            np.add.reduceat(_compute_row_contributions(selected, rank, width), starts),
        )
        return pa.concat_batches([summed.cast(batch.schema), batch.filter(~row_mask)])

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in _split_batches(batches, rank):
            if pending_group is not None:
                batch = pa.concat_batches([pending_group, batch])
            if last_group_start := int(_find_group_starts(batch, keys)[-1]):
                yield aggregate_batch(batch[:last_group_start])
            pending_group = aggregate_batch(batch[last_group_start:])
        if pending_group is not None:
            yield pending_group

    return rows.sortWithinPartitions(*keys).mapInArrow(aggregate_partition, rows.schema)


def _find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changes = [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys]
    return np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))


def _get_sums_widths(batch: pa.RecordBatch) -> np.ndarray:
    return pc.list_value_length(batch["sums"]).to_numpy()


def _compute_row_contributions(
    batch: pa.RecordBatch, rank: int, width: int
) -> np.ndarray:
    """Return the contribution of each raw or pre-aggregated row to its group's sums."""
    contributions = np.empty((len(batch), width))
    is_raw = _get_sums_widths(batch) != width
    if is_raw.any():
        contributions[is_raw] = _compute_normal_equation_terms(
            _matrix(batch.filter(is_raw)), rank
        )
    if not is_raw.all():
        contributions[~is_raw] = _matrix(batch.filter(~is_raw))
    return contributions


def _split_batches(
    batches: Iterable[pa.RecordBatch], rank: int
) -> Iterator[pa.RecordBatch]:
    max_rows = max(1, _VALUES_PER_BATCH // rank**2)
    return (
        batch.slice(i, max_rows)
        for batch in batches
        for i in range(0, len(batch), max_rows)
    )


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["sums"].flatten().to_numpy().reshape(len(batch), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _with_sums(batch: pa.RecordBatch, sums: np.ndarray) -> pa.RecordBatch:
    return batch.drop_columns("sums").append_column("sums", _to_list_array(sums))


def _compute_normal_equation_terms(rows: np.ndarray, rank: int) -> np.ndarray:
    """Expand each ``x, weight, target, totals`` row into its Gram triangle, moments and totals."""
    x, weight, target, totals = np.split(rows, [rank, rank + 1, rank + 2], axis=1)
    i, j = np.triu_indices(rank)
    return np.hstack([(weight * x)[:, i] * x[:, j], target * x, totals])


def _solve_batch(
    batch: pa.RecordBatch, rank: int, nonnegative: bool, shared: Sequence
) -> dict:
    i, j = np.triu_indices(rank)
    triangles, moments, _ = np.split(_matrix(batch), [len(i), len(i) + rank], axis=1)
    grams = np.empty((len(batch), rank, rank))
    grams[:, i, j] = grams[:, j, i] = triangles + (shared or 0)
    systems = grams + batch["ridge"].to_numpy()[:, None, None] * np.eye(rank)
    vectors = (_solve_nonnegative if nonnegative else _solve_unconstrained)(
        systems, moments
    )
    gains = (vectors * moments).sum(axis=1)
    return {
        "vector": _to_list_array(vectors),
        "gain": gains,
        "trace": grams.trace(axis1=1, axis2=2),
    }


def _solve_unconstrained(systems: np.ndarray, moments: np.ndarray) -> np.ndarray:
    return np.linalg.solve(systems, moments[:, :, None])[:, :, 0]


def _solve_nonnegative(systems: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve nonnegative least squares exactly by block principal pivoting (Júdice and Pires, 1994).

    All infeasible variables are exchanged between the free and active sets at once. If that stops
    reducing their count, only the last one is exchanged, which guarantees termination.
    """
    rank = moments.shape[1]
    vectors = np.zeros_like(moments)
    free_set = np.ones(moments.shape, bool)
    pending = np.arange(len(moments))
    min_infeasible = np.full(len(moments), rank + 1)
    while len(pending):
        lhs = systems[pending]
        rhs = moments[pending]
        is_free = free_set[pending]
        reduced = np.where(is_free[:, :, None] & is_free[:, None, :], lhs, np.eye(rank))
        vectors[pending] = x = _solve_unconstrained(reduced, rhs * is_free)
        gradient = np.einsum("nij,nj->ni", lhs, x) - rhs
        infeasible = np.where(
            is_free, x < 0, gradient < -1e-10 * np.abs(rhs).max(axis=1, keepdims=True)
        )
        n_infeasible = infeasible.sum(axis=1)
        is_last = infeasible.cumsum(axis=1) == n_infeasible[:, None]
        free_set[pending] ^= infeasible & (
            is_last | (n_infeasible < min_infeasible[pending])[:, None]
        )
        min_infeasible[pending] = np.minimum(min_infeasible[pending], n_infeasible)
        pending = pending[n_infeasible > 0]
    return vectors
