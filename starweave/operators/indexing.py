"""Encode user and business string ids as dense integer indices, most frequent id first.

The dictionaries are distributed tables. Unlike the labels of a ``StringIndexer``, they never have
to fit in the memory of one process.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.concurrency import run_concurrently
from starweave.functions.ratings import unpivot_sides
from starweave.operators.ordering import with_distributed_row_number
from starweave.operators.skew import lookup
from starweave.sides import Side
from starweave.sources.changelog import AppendTable, HighWaterMarkTable
from starweave.sources.scratch import materialize, materialize_with_metrics

MAX_ID_NO = 2**31 - 1


def count_ids(ratings: DataFrame) -> DataFrame:
    """Count ratings per user and per business in one pass, returning ``side, id, n_ratings``."""
    return (
        ratings.select(unpivot_sides("id"))
        .groupBy("side", "id")
        .agg(F.count("*").alias("n_ratings"))
    )


def assign_id_indices(
    counts: DataFrame, offsets: Mapping[str, int] | None = None
) -> DataFrame:
    """Add ``id_no``, a sequential index per side, ordered by ``n_ratings`` descending, then id.

    Indices start at the side's value in ``offsets``, or at zero if it has none.
    """
    ranked = with_distributed_row_number(counts, ["side"], [F.desc("n_ratings"), "id"])
    offset_exprs = [
        F.when(F.col("side") == side, offset)
        for side, offset in (offsets or {}).items()
    ]
    index = F.coalesce(*offset_exprs, F.lit(0)) + F.col("place") - 1
    overflow = F.raise_error(
        F.format_string("too many %s ids for 32-bit numbers", "side")
    )
    id_no = F.when(index <= MAX_ID_NO, index.cast("int")).otherwise(overflow)
    return ranked.select("side", "id", id_no.alias("id_no"), "n_ratings")


def build_dictionary(ratings: DataFrame) -> DataFrame:
    """Return ``side, id, id_no, n_ratings`` for every id in ``ratings``."""
    return assign_id_indices(count_ids(ratings))


def filter_side(df: DataFrame, side: Side) -> DataFrame:
    """Filter to one side's rows and drop the ``side`` column."""
    return df.filter(F.col("side") == side.value).drop("side")


def split_dictionary(dictionary: DataFrame) -> dict[Side, DataFrame]:
    """Materialize each side separately so the smaller one can be broadcast independently."""
    jobs = (partial(materialize, filter_side(dictionary, side)) for side in Side)
    return dict(zip(Side, run_concurrently(dictionary.sparkSession, *jobs)))


def with_id_indices(
    ratings: DataFrame, dictionaries: Mapping[Side, DataFrame]
) -> DataFrame:
    """Add ``user_no`` and ``business_no`` to every rating whose ids are in the dictionaries."""
    index_tables = {
        side.key: table.selectExpr(f"id AS {side.key}", f"id_no AS {side.number}")
        for side, table in dictionaries.items()
    }
    return lookup(ratings, index_tables)


class StoredDictionary(AppendTable):
    """Append-only id dictionaries, which keep indices stable across saved models.

    Columns are ``side, id, id_no`` and ``batch``, the label of the batch that introduced the id.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "side string, id string, id_no int, batch string")

    def extend(self, ratings: DataFrame, label: str) -> None:
        """Index and append the unseen ids in ``ratings``, skipping the write if there are none."""
        previous_sizes = self.facts
        new_ids = count_ids(ratings).join(self.read(), ["side", "id"], "left_anti")
        indexed, sizes = index_new_ids(
            new_ids.withColumn("is_new", F.lit(True)), previous_sizes
        )
        if sizes != previous_sizes:
            self.append(indexed.withColumn("batch", F.lit(label)), label, **sizes)


class CountingDictionary(HighWaterMarkTable):
    """Incremental dictionaries of ``side, id, id_no, n_ratings``, where the caller flags new ids.

    Batches have columns ``side, id, n_ratings, is_new``. Writes never read the existing rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "side string, id string, id_no int, n_ratings bigint"
        super().__init__(spark, path, schema, ["side", "id"])

    def write(self, rows: DataFrame, label: str, **facts: Any) -> None:
        """Upsert a batch, assigning indices to new ids and updating counts for existing ones."""
        indexed, sizes = index_new_ids(rows, self.facts)
        super().write(indexed, label, **facts, **sizes)


def index_new_ids(
    counts: DataFrame, facts: Mapping[str, Any]
) -> tuple[DataFrame, dict[str, int]]:
    """Assign ``id_no`` to rows flagged ``is_new``; return all rows and the new dictionary sizes.

    ``facts`` holds the previous dictionary sizes, keyed by side name.
    """
    offsets = {side.value: facts.get(side.value, 0) for side in Side}
    counts, n_added = materialize_with_metrics(
        counts,
        **{
            side: F.count_if(F.col("is_new") & (F.col("side") == side))
            for side in offsets
        },
    )
    indexed = assign_id_indices(counts.filter("is_new"), offsets)
    combined = indexed.unionByName(
        counts.filter("NOT is_new"), allowMissingColumns=True
    )
    return combined, {side: offsets[side] + n_added[side] for side in offsets}
