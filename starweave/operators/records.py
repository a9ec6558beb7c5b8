"""Deduplicate records by key and upsert them into stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.sources.changelog import UpsertTable
from starweave.sources.scratch import materialize


def get_latest_records(
    records: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the ``columns`` and ``line_id`` of the latest record per key, plus ``n_records``.

    Uses an aggregation rather than a window so that hot keys are reduced map-side.
    """
    latest = records.groupBy(key).agg(
        F.max_by(F.struct(*columns, "line_id"), "line_id").alias("latest"),
        F.count("*").alias("n_records"),
    )
    return latest.select(key, "latest.*", "n_records")


def outcome(old: Column, new: Column) -> Column:
    """Classify a row as ``inserted`` if ``old`` is null, otherwise ``unchanged`` or ``updated``."""
    return (
        F.when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )


def merge_into(
    table: UpsertTable,
    incoming: DataFrame,
    batch_id: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Upsert the new and changed rows of ``incoming``. ``batch_id`` must identify the batch.

    Returns ``incoming`` with the ``stored`` values and an ``outcome``: ``inserted``, ``updated`` or
    ``unchanged``. Rerunning the latest batch is idempotent: it writes nothing and reports the same
    outcomes. If ``incoming`` is not materialized, pass a materialized table with the same keys as
    ``keys_from``.
    """
    values = F.struct(*table.values)
    is_rerun = table.ends_with(batch_id)
    incoming_keys = (incoming if keys_from is None else keys_from).select(table.keys)
    existing = table.read(batch_id if is_rerun else None, needed=incoming_keys)
    joined = incoming.join(
        existing.select(*table.keys, values.alias("stored")), table.keys, "left"
    )
    classified = materialize(
        joined.withColumn("outcome", outcome(F.col("stored"), values))
    )
    if not is_rerun:
        table.append(classified.filter("outcome != 'unchanged'"), batch_id)
    return classified
