"""Numbered, immutable versions of a set of Parquet tables.

Each version is written to its own directory and committed by creating a small manifest file.
Nothing is overwritten, so an interrupted run leaves every earlier version usable. A label
identifies the step that produced a version, which lets a rerun skip completed steps.
A store does not support concurrent writers.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starweave.concurrency import run_concurrently
from starweave.sources import files
from starweave.sources.scratch import write_table

_LABEL_PATTERN = r"[A-Za-z0-9_-]+"
_MANIFEST_NAME_RE = re.compile(rf"(\d+)-({_LABEL_PATTERN})\.json")
_FOLDER_NAME_RE = re.compile(rf"\d+-{_LABEL_PATTERN}-[0-9a-f]{{8}}")


@dataclass(frozen=True)
class VersionedStore:
    """A directory of versioned tables and their manifests."""

    spark: SparkSession
    path: str

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        names = files.list_names(self.spark, f"{self.path}/manifests")
        matches = filter(None, map(_MANIFEST_NAME_RE.fullmatch, names))
        return [Version(self, int(match[1]), match[2]) for match in matches]

    def latest(self, label: str | None = None) -> Version | None:
        """Return the latest version, optionally filtered by label, or ``None`` if there is none."""
        matches = [
            version for version in self.versions() if label in (None, version.label)
        ]
        return matches[-1] if matches else None

    def folders(self) -> list[str]:
        """List the directories of all versions, including uncommitted ones."""
        names = filter(
            _FOLDER_NAME_RE.fullmatch, files.list_names(self.spark, self.path)
        )
        return [f"{self.path}/{name}" for name in names]

    def draft(self, label: str = "run", history: list[Version] | None = None) -> Draft:
        """Start the next version. Pass an up-to-date ``history`` to avoid relisting versions."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold letters, digits, '-' and '_' only: {label!r}"
            )
        history = self.versions() if history is None else history
        return Draft(Version(self, history[-1].number + 1 if history else 1, label))

    def commit(
        self, tables: Mapping[str, DataFrame], label: str = "run", **facts: Any
    ) -> Version:
        """Commit ``tables`` as the next version, with ``facts`` as JSON-serialisable metadata."""
        draft = self.draft(label)
        draft.write_all(tables)
        return draft.commit(**facts)


@dataclass(frozen=True)
class Version:
    """A committed set of tables and its metadata."""

    store: VersionedStore
    number: int
    label: str

    @property
    def name(self) -> str:
        """The version number and label, zero-padded so that names sort in commit order."""
        return f"{self.number:09d}-{self.label}"

    @property
    def manifest_path(self) -> str:
        """The path of the manifest, whose existence marks this version as committed."""
        return f"{self.store.path}/manifests/{self.name}.json"

    @property
    def facts(self) -> dict[str, Any]:
        """The metadata, such as metrics and settings, committed with the tables."""
        return self._manifest["facts"]

    @property
    def folder(self) -> str:
        """The directory that contains this version's tables."""
        return f"{self.store.path}/{self._manifest['folder']}"

    def table_path(self, name: str) -> str:
        """Return the Parquet directory of the named table."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read the named table."""
        schema = StructType.fromJson(self._manifest["schemas"][name])
        return self.store.spark.read.schema(schema).parquet(self.table_path(name))

    @cached_property
    def _manifest(self) -> dict[str, Any]:
        return json.loads(files.read_text(self.store.spark, self.manifest_path))


class Draft:
    """An uncommitted version that is not yet visible to readers."""

    def __init__(self, version: Version):
        self.version = version
        self._folder = f"{version.name}-{uuid.uuid4().hex[:8]}"
        self._schemas: dict[str, Any] = {}
        self._own_paths = [f"{version.store.path}/{self._folder}"]

    def path(self, name: str) -> str:
        """Return the directory for a table or other artifact of this version."""
        return f"{self.version.store.path}/{self._folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table to this draft and return a DataFrame that reads from it."""
        self._schemas[name] = df.schema.jsonValue()
        return write_table(df, self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.version.store.spark,
            *(partial(self.write, *item) for item in tables.items()),
        )

    def commit(self, **facts: Any) -> Version:
        """Write the manifest atomically, making the version visible to readers."""
        manifest = {"folder": self._folder, "facts": facts, "schemas": self._schemas}
        spark = self.version.store.spark
        files.write_text_atomically(
            spark, self.version.manifest_path, json.dumps(manifest, indent=1)
        )
        self._own_paths.append(self.version.manifest_path)
        return self.version

    def withdraw(self) -> None:
        """Roll back only this draft: delete its manifest, if committed, then its directory."""
        while self._own_paths:
            file_system, hadoop_path = files.resolve_hadoop_path(
                self.version.store.spark, self._own_paths.pop()
            )
            if file_system.exists(hadoop_path) and not file_system.delete(
                hadoop_path, True
            ):
                raise OSError(f"could not delete {hadoop_path}")
