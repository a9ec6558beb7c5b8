"""The sparse rating matrix as a table of cells, joinable to per-user or per-business tables.

Each cell has ``user_id``, ``business_id`` and the count (``n``), sum (``total``) and sum of squares
(``squares``) of its ratings.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.limits import fits_broadcast, task_count
from starweave.operators.skew import SALT_COLUMN, Salting
from starweave.sides import Side
from starweave.sources.scratch import materialize


def ratings_to_cells(ratings: DataFrame) -> DataFrame:
    """Convert each rating to its own cell, without aggregating."""
    return ratings.selectExpr(
        "*", "1L AS n", "stars AS total", "stars * stars AS squares"
    )


def aggregate_cells(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ratings to one cell per user, business and ``extra_keys`` combination."""
    sums = [F.expr(f"sum({name}) AS {name}") for name in ("n", "total", "squares")]
    return (
        ratings_to_cells(ratings)
        .groupBy("user_id", "business_id", *extra_keys)
        .agg(*sums)
    )


class RatingMatrix:
    """A matrix that reads cells directly from the ratings, which is cheapest for a single sweep."""

    def __init__(self, cells: DataFrame):
        self.cells = cells
        self._saltings: dict[Side, Salting] = {}
        self._counts: dict[Side, DataFrame] = {}
        self._layouts: dict[Side, DataFrame] = {}

    def __enter__(self) -> RatingMatrix:
        return self

    def __exit__(self, *_) -> None:
        """Unpersist the cached layouts."""
        for cells in self._layouts.values():
            cells.unpersist()

    def join(self, side: Side, table: DataFrame) -> DataFrame:
        """Join the cells to ``table`` on ``side.key``."""
        if fits_broadcast(table):
            return self.cells.join(F.broadcast(table), side.key)
        if side in self._layouts:
            return self._join_to_layout(side, table)
        return self._salting(side).join(self.cells, table)

    def join_for_users(self, businesses: DataFrame) -> DataFrame:
        """Join the cells to ``businesses`` ahead of a per-user aggregation."""
        return self.join(Side.BUSINESS, businesses)

    def learn_counts(self, side: Side, counts: DataFrame) -> None:
        """Register these cells' materialized ``id, n_ratings`` to find hot keys without sampling."""
        self._counts[side] = counts.selectExpr(f"id AS {side.key}", "n_ratings")

    def gather(self, cells: DataFrame, side: Side) -> DataFrame:
        """Repartition ``cells`` by ``side.key``, salting hot keys across several partitions."""
        salting = self._salting(side)
        return salting.spread(cells).repartition(self._partitions, *salting.keys)

    def layout(self, side: Side) -> DataFrame:
        """Return the cells salted, partitioned and sorted by one side's key.

        They are cached until the ``with`` block exits, so later joins on that side don't reshuffle
        them.
        """
        if side not in self._layouts:
            salting = self._salting(side)
            self._layouts[side] = (
                salting.spread(self.cells, by=self._piece_chooser(side))
                .repartition(self._partitions, *salting.keys)
                .sortWithinPartitions(*salting.keys)
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            # Spark's planner only uses a cache's partitioning once the cache is populated.
            self._layouts[side].count()
        return self._layouts[side]

    @cached_property
    def _partitions(self) -> int:
        return task_count(self.cells)

    def _piece_chooser(self, side: Side) -> Column | None:
        """Return None to salt by partition, since unaggregated cells may be exact duplicates."""
        return None

    def _join_to_layout(self, side: Side, table: DataFrame) -> DataFrame:
        salting = self._salting(side)
        replicated = salting.replicate(table).repartition(
            self._partitions, *salting.keys
        )
        return (
            self.layout(side)
            .join(replicated.hint("merge"), salting.keys)
            .drop(SALT_COLUMN)
        )

    def _salting(self, side: Side) -> Salting:
        if side not in self._saltings:
            count_col = "n_ratings" if side in self._counts else None
            df = self._counts.get(side, self.cells)
            self._saltings[side] = Salting(df, [side.key], counted_in=count_col)
        return self._saltings[side]


class CachedRatingMatrix(RatingMatrix):
    """A matrix of aggregated cells, cached for repeated passes. Use it as a context manager.

    A table too large to broadcast is co-partitioned with a cached copy of the cells, which is
    salted, partitioned and sorted once per side. A join therefore shuffles only the per-id values,
    never the ratings. Lost cache blocks are recomputed from the materialized cells.
    """

    def __init__(self, cells: DataFrame):
        super().__init__(materialize(cells))

    def join(self, side: Side, table: DataFrame) -> DataFrame:
        if fits_broadcast(table):
            # The next aggregation groups by the other side's id, so that layout keeps it local.
            cells = self._layouts.get(side.other, self.cells)
            return cells.join(F.broadcast(table), side.key).drop(SALT_COLUMN)
        return self._join_to_layout(side, table)

    def join_for_users(self, businesses: DataFrame) -> DataFrame:
        # When partitioned by business, each task has about one cell per user. A cell is smaller
        # than its partial aggregates, so shuffle before aggregating.
        joined = super().join_for_users(businesses)
        return joined if fits_broadcast(businesses) else self.gather(joined, Side.USER)

    def _piece_chooser(self, side: Side) -> Column:
        return F.xxhash64(side.other.key)
