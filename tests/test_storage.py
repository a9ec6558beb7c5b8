"""Test the versioned store, changelog tables and intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starweave.concurrency import run_concurrently
from starweave.sources import changelog, scratch
from starweave.sources.store import VersionedStore


def folder_of(table) -> Path:
    return Path(urlparse(table.inputFiles()[0]).path).parent


def test_uncommitted_draft_is_invisible_and_preserves_earlier_versions(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "with, odd name"))
    store.commit({"numbers": spark.range(3)}, "first", size=3)
    store.draft("stopped").write("numbers", spark.range(9))
    assert (store.latest().label, store.latest().facts) == ("first", {"size": 3})

    store.commit({"numbers": spark.range(5)}, "stopped")
    assert [version.table("numbers").count() for version in store.versions()] == [3, 5]


def test_store_rejects_conflicting_commits_and_invalid_labels(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    first_draft = store.draft()
    conflicting_draft = store.draft()
    first_draft.commit(winner=True)
    with pytest.raises(FileExistsError):
        conflicting_draft.commit(winner=False)
    assert [version.facts for version in store.versions()] == [{"winner": True}]
    with pytest.raises(ValueError, match="label"):
        store.draft("../elsewhere")


@pytest.mark.parametrize(
    "kind, expected",
    [
        (changelog.UpsertTable, 1),
        (changelog.TotalsTable, 17),
        (changelog.HighWaterMarkTable, 9),
    ],
)
def test_keyed_table_writes_are_idempotent_across_snapshots(
    spark, tmp_path, monkeypatch, kind, expected
):
    monkeypatch.setattr(changelog, "BATCHES_PER_SNAPSHOT", 2)
    table = kind(spark, str(tmp_path), "key string, value bigint", ["key"])
    for label, value in [("a", 3), ("b", 9), ("c", 4), ("b", 50), ("d", 1)]:
        batch_df = spark.sql(
            f"VALUES ('shared', {value}), ('{label}', 0) AS batch(key, value)"
        )
        table.write(batch_df, label, last=label)
        assert table.facts["last"] >= label
    assert dict(table.read().collect()) == {
        "shared": expected,
        **dict.fromkeys("abcd", 0),
    }
    assert dict(table.read(before="b").collect()) == {"shared": 3, "a": 0}
    assert table.changes().count() == 4 + 2


def test_temporary_tables_drops_only_intermediates_created_in_scope(spark, tmp_path):
    existing_df = scratch.materialize(spark.range(1))
    with scratch.temporary_tables():
        output_df = scratch.write_table(spark.range(2), str(tmp_path / "result"))
        scratch.drop_materialized(output_df)
        temp_dirs = run_concurrently(
            spark, *[lambda: folder_of(scratch.materialize(spark.range(3)))] * 2
        )
        assert all(path.exists() for path in temp_dirs)
    assert not any(path.exists() for path in temp_dirs)
    assert (existing_df.count(), output_df.count()) == (1, 2)


def test_frees_intermediates_keeps_only_result_dependencies(spark):
    temp_dirs = []

    @scratch.frees_intermediates
    def run_step():
        source_df = scratch.materialize(spark.range(3))
        filtered_df = scratch.materialize(source_df.filter("id > 0"))
        temp_dirs.extend(map(folder_of, (source_df, filtered_df)))
        return filtered_df.selectExpr("sum(id)")

    with scratch.temporary_tables():
        assert run_step().first()[0] == 3
        assert [path.exists() for path in temp_dirs] == [False, True]
    assert not temp_dirs[1].exists()


def test_default_output_dir_is_logged(spark, caplog):
    assert scratch.resolve_output_dir(spark, None) in caplog.text


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_DIR_KEY: "/shared/"}
    )
    assert scratch.get_checkpoint_dir(configured_spark) == "/shared"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
