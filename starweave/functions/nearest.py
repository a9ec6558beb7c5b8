"""Executor-side top-k search over a bounded block of vectors.

Spark routes queries to blocks (see ``operators.search``); these helpers only score a block and
compute upper bounds on its scores without scanning it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Scores equal to this many decimal places are ties, broken by the lower ID.
SCORE_DECIMALS = 9
# Maximum size of a cluster of nearby vectors.
_CLUSTER_SIZE = 256
# From this many dimensions up, large matrix multiplications help more than tight clusters.
_HIGH_DIM_THRESHOLD = 16
MAX_QUERY_CLUSTER_SIZE = 4 * _CLUSTER_SIZE
# Number of item clusters scored per step.
_CLUSTERS_PER_STEP = 16
# Each step scores this many of its best candidates first, which prunes most of the rest.
_INITIAL_SCAN_SIZE = 64
# Tolerance that widens bounds by more than their floating-point error.
_EPSILON = 1e-12
_BATCHES_PER_CALL = 8

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BoundingBalls(NamedTuple):
    """The bounding ball and maximum norm of each of several vector clusters."""

    centre: np.ndarray
    radius: np.ndarray
    longest: np.ndarray

    @classmethod
    def around(cls, clusters: Iterable[np.ndarray]) -> BoundingBalls:
        """Compute a bounding ball for each cluster, given as a non-empty matrix of vectors."""
        stats = [
            (x.mean(0), _lengths(x - x.mean(0)).max(), _lengths(x).max())
            for x in clusters
        ]
        return cls(*map(np.array, zip(*stats)))

    def take(self, indices: np.ndarray) -> BoundingBalls:
        """Select the balls at the given indices."""
        return BoundingBalls(*(column[indices] for column in self))

    def ceilings(self, directions: np.ndarray, query_radius: float = 0.0) -> np.ndarray:
        """Upper-bound each ball's score for unit vectors within ``query_radius`` of each direction.

        Takes the smaller of two bounds: the ball's maximum projection onto the query, and its
        maximum norm minus a penalty that grows with its distance from the query direction. The
        second bound is the tight one for cosine similarity.
        """
        projections = directions @ self.centre.T
        centre_norms = _lengths(self.centre)
        max_norms = np.maximum(self.longest, _EPSILON)
        sq_dists = (
            centre_norms**2
            - 2 * max_norms * projections
            + (max_norms * _lengths(directions)[:, None]) ** 2
        )
        min_dists = (
            np.sqrt(sq_dists.clip(0)) - self.radius - query_radius * max_norms
        ).clip(0)
        max_projections = projections + self.radius + query_radius * centre_norms
        return (
            np.minimum(max_projections, max_norms - min_dists**2 / (2 * max_norms))
            + _EPSILON * max_norms
        )


class VectorBlock:
    """A block of ``id, vector`` rows indexed for top-k search."""

    def __init__(self, items: pa.Table):
        self._items = (
            items.select(["id", "vector"])
            .sort_by("id")
            .combine_chunks()
            .to_batches()[0]
        )
        vectors = to_matrix(self._items["vector"])
        self._bundles = list(_bundles(vectors))
        self._balls = BoundingBalls.around(
            vectors[cluster] for cluster in self._bundles
        )

    def best_matches(self, queries: pa.Table, k: int, margin: float) -> pa.ListArray:
        """Return each query's top ``k`` items as ``id, score, vector``.

        Skips items in the query's ``excluded`` list, and items that cannot exceed its ``floor`` or
        its current k-th best score by more than ``margin``.
        """
        vectors = to_matrix(queries["vector"])
        min_scores = queries["floor"].to_numpy()
        excluded_ids = queries["excluded"].combine_chunks()
        scores = np.empty((len(vectors), k))
        indices = np.empty((len(vectors), k), dtype=np.int64)
        for rows in _cluster_queries(vectors):
            excluded_indices = self._places_of(excluded_ids.take(rows))
            top_k = _TopKState(
                vectors[rows], min_scores[rows], excluded_indices, k, margin
            )
            self._scan(top_k)
            scores[rows], indices[rows] = top_k.scores, top_k.places

        is_match = scores > -np.inf
        matches = self._items.take(indices[is_match]).add_column(
            1, "score", pa.array(scores[is_match])
        )
        return _to_list_array(matches.to_struct_array(), is_match.sum(axis=1))

    def _places_of(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Locate IDs from this block by binary search; a hash table would outsize the block."""
        ids = id_lists.flatten()
        block_ids = self._items["id"]
        indices = np.zeros(len(ids), np.int64)
        for bit in reversed(range(len(block_ids).bit_length() if len(ids) else 0)):
            probes = np.minimum(indices + (1 << bit), len(block_ids) - 1)
            indices = np.where(
                pc.less_equal(block_ids.take(probes), ids).fill_null(False),
                probes,
                indices,
            )
        return _to_list_array(
            pa.array(indices), pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )

    def _scan(self, top_k: _TopKState) -> None:
        """Scan clusters best-first until none of the remaining ones can improve the top k."""
        vectors = to_matrix(self._items["vector"])
        upper_bounds = top_k.reach(self._balls)
        pending = np.argsort(-upper_bounds - self._balls.centre @ top_k.heading)
        while len(pending := pending[upper_bounds[pending] > top_k.lowest_need()]):
            batch, pending = np.split(pending, [_CLUSTERS_PER_STEP])
            batch = batch[top_k.may_gain_from(self._balls.take(batch)).any(axis=0)]
            if len(batch):
                indices = np.sort(
                    np.concatenate([self._bundles[cluster] for cluster in batch])
                )
                top_k.offer(indices, vectors.take(indices, axis=0))


class _QueryCluster:
    """Queries with similar directions, each with a score threshold that items must exceed."""

    def __init__(self, vectors: np.ndarray, thresholds: np.ndarray):
        self._points, self._to_beat = vectors, thresholds
        self._directions = _directions(vectors)
        self._lengths = _lengths(vectors)
        (self.heading,), (self._spread,), _ = BoundingBalls.around([self._directions])

    def reach(self, balls: BoundingBalls) -> np.ndarray:
        """Return each ball's score upper bound over all queries, normalised by query norm."""
        return balls.ceilings(self.heading[None], self._spread)[0]

    def lowest_need(self) -> float:
        """Return the pruning threshold a ball's :meth:`reach` must exceed to improve any query."""
        zero_norm_thresholds = np.where(self._to_beat < 0, -np.inf, np.inf)
        return np.divide(
            self._to_beat,
            self._lengths,
            out=zero_norm_thresholds,
            where=self._lengths > 0,
        ).min()

    def may_gain_from(self, balls: BoundingBalls) -> np.ndarray:
        """Return a query-by-ball mask of the upper bounds that exceed the query's threshold."""
        return (
            self._lengths[:, None] * balls.ceilings(self._directions)
            > self._to_beat[:, None]
        )


class _TopKState(_QueryCluster):
    """Each query's running top ``k`` items, as ``scores`` and row indices (``places``)."""

    def __init__(
        self,
        vectors: np.ndarray,
        min_scores: np.ndarray,
        excluded_indices: pa.ListArray,
        k: int,
        margin: float,
    ):
        super().__init__(vectors, min_scores + margin)
        self._k, self._margin = k, margin
        self._banned_row = pc.list_parent_indices(excluded_indices).to_numpy()
        self._banned_place = excluded_indices.flatten().to_numpy()
        self.scores = np.full((len(vectors), k), -np.inf)
        self.places = np.zeros((len(vectors), k), dtype=np.int64)

    def offer(self, indices: np.ndarray, vectors: np.ndarray) -> None:
        """Merge candidate items into each query's top k. ``indices`` must be sorted ascending."""
        upper_bounds = self.reach(
            BoundingBalls(vectors, np.zeros(len(vectors)), _lengths(vectors))
        )
        for batch in np.split(
            np.argsort(-vectors @ self.heading), [_INITIAL_SCAN_SIZE]
        ):
            batch = np.sort(batch[upper_bounds[batch] > self.lowest_need()])
            if len(batch):
                self._score(indices[batch], vectors.take(batch, axis=0))

    def _score(self, indices: np.ndarray, vectors: np.ndarray) -> None:
        scores = self._points @ vectors.T
        excluded_cols = indices.searchsorted(self._banned_place)
        in_batch = indices.take(excluded_cols, mode="clip") == self._banned_place
        scores[self._banned_row[in_batch], excluded_cols[in_batch]] = -np.inf

        meets_threshold = scores >= self._to_beat[:, None]
        rows = np.flatnonzero(meets_threshold.any(axis=1))
        is_candidate = meets_threshold.any(axis=0)
        if not len(rows):
            return
        top_scores, columns = _top_k_per_row(
            scores[rows].compress(is_candidate, axis=1), self._k
        )
        merged_scores = np.hstack([self.scores[rows], top_scores])
        merged_indices = np.hstack([self.places[rows], indices[is_candidate][columns]])
        top_k_order = np.lexsort(
            (merged_indices, -merged_scores.round(SCORE_DECIMALS))
        )[:, : self._k]
        self.scores[rows] = np.take_along_axis(merged_scores, top_k_order, axis=1)
        self.places[rows] = np.take_along_axis(merged_indices, top_k_order, axis=1)
        self._to_beat = np.maximum(self._to_beat, self.scores[:, -1] + self._margin)


def find_candidate_cells(
    queries: pa.Table, cells: BoundingBalls | None, margin: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query cluster's row indices and the cells that could exceed a query's ``floor``.

    Queries that no cell can improve are omitted. If ``cells`` is None, all queries map to cell 0.
    """
    vectors = to_matrix(queries["vector"])
    min_scores = queries["floor"].to_numpy()
    for rows in _cluster_queries(vectors):
        if cells is None:
            yield rows, np.zeros(1, int)
            continue
        cluster = _QueryCluster(vectors[rows], min_scores[rows] + margin)
        candidates = np.flatnonzero(cluster.reach(cells) > cluster.lowest_need())
        can_improve = cluster.may_gain_from(cells.take(candidates))
        if can_improve.any():
            yield rows[can_improve.any(axis=1)], candidates[can_improve.any(axis=0)]


def iter_groups(table: pa.Table) -> Iterator[tuple[object, pa.Table]]:
    """Yield each distinct ``group`` value with its rows, preserving row order."""
    encoded = table["group"].combine_chunks().dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    group_indices = np.split(
        np.argsort(codes, kind="stable"), np.bincount(codes).cumsum()
    )
    for group, indices in zip(encoded.dictionary.to_pylist(), group_indices):
        yield group, table.take(indices)


def iter_batch_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[object, pa.Table]]:
    """Apply :func:`iter_groups` to a few record batches at a time."""
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CALL)):
        yield from iter_groups(pa.Table.from_batches(chunk))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of same-dimension vectors to a matrix with one vector per row."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def _cluster_queries(vectors: np.ndarray) -> Iterator[np.ndarray]:
    is_high_dim = vectors.shape[1] >= _HIGH_DIM_THRESHOLD
    return _bundles(
        _directions(vectors), MAX_QUERY_CLUSTER_SIZE if is_high_dim else _CLUSTER_SIZE
    )


def _bundles(
    vectors: np.ndarray, max_size: int = _CLUSTER_SIZE
) -> Iterator[np.ndarray]:
    """Yield clusters of row indices, built by median splits on the highest-variance axis."""
    pending = [np.arange(len(vectors))]
    while pending:
        rows = pending.pop()
        if len(rows) <= max_size:
            yield rows
        else:
            mid = len(rows) // 2
            axis = vectors[rows].var(axis=0).argmax()
            pending += np.split(rows[np.argpartition(vectors[rows, axis], mid)], [mid])


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores and column indices, breaking ties by lowest index."""
    rows = np.arange(len(scores))
    rounded = scores.round(SCORE_DECIMALS)
    values, columns = [], []
    for _ in range(k):
        column = rounded.argmax(axis=1)
        values.append(scores[rows, column])
        columns.append(column)
        rounded[rows, column] = scores[rows, column] = -np.inf
    return np.column_stack(values), np.column_stack(columns)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _directions(vectors: np.ndarray) -> np.ndarray:
    norms = _lengths(vectors)
    return vectors / np.where(norms > 0, norms, 1.0)[:, None]


def _to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, lengths.cumsum()], pa.int32()), values
    )
