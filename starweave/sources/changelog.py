"""Merge-on-read Parquet tables with exactly-once batch writes.

Each batch is stored separately and batches are merged at read time, so the cost of a write scales
with the batch rather than the table. The table is periodically compacted into a snapshot, and
readers start from the latest one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starweave.sieves import merge_duplicates, apply_bloom_filter
from starweave.sources.store import Draft, VersionedStore, Version

BATCHES_PER_SNAPSHOT = 32
_SNAPSHOT_KEY = "_snapshot"


class AppendTable:
    """An append-only table that retains the rows of every batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.store = VersionedStore(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return self.store.latest(label) is not None

    def ends_with(self, label: str) -> bool:
        """Return whether the latest batch, ignoring snapshots, has this label."""
        labels = [
            version.label
            for version in self.store.versions()
            if version.label != _SNAPSHOT_KEY
        ]
        return labels[-1:] == [label]

    @property
    def facts(self) -> dict[str, Any]:
        """The metadata committed with the latest batch."""
        latest = self.store.latest()
        return latest.facts if latest else {}

    def write(self, df: DataFrame, label: str, **facts: Any) -> None:
        """Append a batch idempotently, skipping it if its label is already committed."""
        history = self.store.versions()
        if all(version.label != label for version in history):
            self._extend(history, df, label, facts)

    def append(self, df: DataFrame, label: str, **facts: Any) -> None:
        """Append a batch, even if its label is already committed."""
        self._extend(self.store.versions(), df, label, facts)

    def read(
        self,
        before: str | None = None,
        needed: DataFrame | None = None,
        force_merge: bool = False,
    ) -> DataFrame:
        """Read the current table, or its state prior to the last batch labelled ``before``.

        If ``needed`` keys are given, rows with other keys may be pruned. A table with a single
        batch is assumed to have unique keys and is not merged, unless ``force_merge`` is set.
        """
        history = self.store.versions()
        label_indices = [
            i for i, version in enumerate(history) if version.label == before
        ]
        batches = _versions_since_snapshot(history[: max(label_indices, default=None)])
        df = self._read_batches(batches)
        if needed is not None:
            df = apply_bloom_filter(df, needed)
        if force_merge or len(batches) > 1:
            df = self._fold(df)
        return df.select(*self.schema.names)

    def changes(self) -> DataFrame:
        """Return the table's unmerged rows, for queries that can skip the merge."""
        return self._read_batches(_versions_since_snapshot(self.store.versions()))

    def _read_batches(self, batches: list[Version]) -> DataFrame:
        spark = self.store.spark
        schema = StructType(list(self.schema)).add("_version", "long")
        if not batches:
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).parquet(
            *(batch.table_path("rows") for batch in batches)
        )

    def _extend(
        self, history: list[Version], df: DataFrame, label: str, facts: dict[str, Any]
    ) -> None:
        new_version = self._commit(self.store.draft(label, history), df, facts)
        if (
            len(_versions_since_snapshot([*history, new_version]))
            > BATCHES_PER_SNAPSHOT
        ):
            self._compact()

    def _commit(self, draft: Draft, df: DataFrame, facts: dict[str, Any]) -> Version:
        columns = [
            F.col(field.name).cast(field.dataType.simpleString())
            for field in self.schema
        ]
        version_col = F.lit(draft.version.number).cast("long").alias("_version")
        draft.write("rows", df.select(*columns, version_col))
        return draft.commit(**facts)

    def _fold(self, df: DataFrame) -> DataFrame:
        return df

    def _compact(self) -> None:
        """Do nothing: appended rows never supersede each other, so a snapshot has no benefit."""


class _KeyedTable(AppendTable):
    """A table with one row per key. Keys must be unique within each batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.values = [name for name in self.schema.names if name not in self.keys]

    def _compact(self) -> None:
        self._commit(self.store.draft(_SNAPSHOT_KEY), self.read(), self.facts)


class UpsertTable(_KeyedTable):
    """A keyed table that keeps the most recently written row for each key."""

    def settled(self) -> DataFrame:
        """Read the table for repeated scans: merge updated keys once, read the rest in place."""
        return merge_duplicates(self.changes(), self.keys, self._fold)

    def _fold(self, df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*self.values), "_version").alias("_newest")
        return df.groupBy(*self.keys).agg(latest).select(*self.keys, "_newest.*")


class TotalsTable(_KeyedTable):
    """A keyed table that sums each value column across batches."""

    def _fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in self.values]
        )


class HighWaterMarkTable(_KeyedTable):
    """A keyed table that keeps the maximum of each value column across batches, ignoring nulls."""

    def _fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *[F.max(name).alias(name) for name in self.values]
        )


def _versions_since_snapshot(history: list[Version]) -> list[Version]:
    snapshot_indices = [
        i for i, version in enumerate(history) if version.label == _SNAPSHOT_KEY
    ]
    return history[max(snapshot_indices, default=0) :]
