"""Test that deleted users are erased from stored tables and do not affect any factor vector."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starweave.plans import erasure
from starweave.plans.erasure import erase_departed_users
from starweave.sources.store import VersionedStore
from tests import checks, sites
from tests.runs import parametrize_runs

TRIPLES = [
    *[("leaver", business, 1.0) for business in ("cafe", "inn", "hideout")],
    *[("waverer", business, 2.0) for business in ("cafe", "inn")],
    ("stayer", "cafe", 5.0),
]


@pytest.fixture
def site(tmp_path):
    data_dir = sites.write_dataset(
        tmp_path / "data", reviews=sites.make_reviews(TRIPLES)
    )
    register_users(data_dir, "waverer", "stayer")
    return data_dir


def register_users(data_dir, *user_ids):
    path = Path(data_dir) / "reviewers.parquet" / "part-0.parquet"
    sites.write_rows(path, "reviewers", [{"user_id": user_id} for user_id in user_ids])


def read_stored_rows_as_text(store_dir):
    """Return the rows of all stored versions, including uncommitted ones, as a string."""
    return str(
        [pq.read_table(path).to_pylist() for path in Path(store_dir).rglob("*.parquet")]
    )


@parametrize_runs(erase_departed_users)
def test_refits_on_retained_ratings_and_preserves_id_indices(spark, run):
    registered_ids = {row["user_id"] for row in sites.read_rows(run.site, "reviewers")}
    ratings = checks.read_valid_ratings(run.site)
    retained = [rating for rating in ratings if rating["user_id"] in registered_ids]
    user_factors, business_factors = checks.run_als_sweep(
        retained, checks.init_vectors_from_hash(retained, 3)
    )
    for actual, expected in zip(
        checks.extract_vectors(run.rows), (user_factors, business_factors)
    ):
        checks.assert_vectors_close(actual, expected)

    erased_counts = {"ratings": len(ratings) - len(retained)}
    for side, plural in (("user", "users"), ("business", "businesses")):
        before, after = (
            checks.count_by_key(records, f"{side}_id")
            for records in (ratings, retained)
        )
        indexed_ids = enumerate(sorted(before, key=lambda x: (-before[x], x.encode())))
        expected = [
            (x, n, after[x], before[x] - after[x]) for n, x in indexed_ids if x in after
        ]
        checks.assert_same_rows(
            [row[1:5] for row in run.rows if row.side == side], expected
        )
        erased_counts[plural] = len(before) - len(after)
    for user, recommended_ids in checks.get_values_by_id(
        run.rows, "user", "business_ids"
    ).items():
        checks.assert_top_k_ids(recommended_ids, user_factors[user], business_factors)
    assert set(
        checks.get_values_by_id(run.rows, "business", "business_ids").values()
    ) == {None}

    (version,) = VersionedStore(spark, run.out_dir).versions()
    assert version.facts["erased"] == erased_counts and erased_counts["ratings"]
    assert version.table("ratings").count() == len(retained)


def test_retry_after_failure_completes_erasure_and_is_idempotent(
    spark, site, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise ConnectionError("stopped before the erasure")

    out_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(erasure, "lookup_reading_once", simulate_failure)
        erase_departed_users(spark, site, str(out_dir))
    rows = erase_departed_users(spark, site, str(out_dir)).collect()
    output_paths = sorted(out_dir.rglob("*"))
    expected = [
        ("waverer", 1, 2, 0),
        ("stayer", 2, 1, 0),
        ("cafe", 0, 2, 1),
        ("inn", 1, 1, 1),
    ]
    checks.assert_same_rows([row[1:5] for row in rows], expected)
    assert [
        x
        for x in ("leaver", "hideout", "stayer")
        if x in read_stored_rows_as_text(out_dir)
    ] == ["stayer"]

    checks.assert_same_rows(
        erase_departed_users(spark, site, str(out_dir)).collect(), rows
    )
    assert sorted(out_dir.rglob("*")) == output_paths


def test_subsequent_run_erases_more_users_and_reports_paths_to_purge(
    spark, site, tmp_path, caplog
):
    out_dir = str(tmp_path / "out")
    erase_departed_users(spark, site, out_dir)
    register_users(site, "stayer", "joiner")
    new_reviews = sites.make_reviews([("joiner", "cafe", 3.0)])
    sites.write_rows(
        Path(site) / "reviews.parquet" / "landed.parquet", "reviews", new_reviews
    )
    rows = erase_departed_users(spark, site, out_dir).collect()
    expected = [("stayer", 2, 1, 0), ("joiner", 3, 1, 0), ("cafe", 0, 2, 2)]
    checks.assert_same_rows([row[1:5] for row in rows], expected)

    (stale_dir,) = VersionedStore(spark, out_dir).latest().facts["awaiting_purge"]
    assert stale_dir in caplog.text and "waverer" in read_stored_rows_as_text(stale_dir)
    shutil.rmtree(stale_dir)
    assert "waverer" not in read_stored_rows_as_text(out_dir)
    checks.assert_same_rows(erase_departed_users(spark, site, out_dir).collect(), rows)
