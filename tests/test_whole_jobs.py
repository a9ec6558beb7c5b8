"""Test the end-to-end jobs, from raw JSON to published recommendations."""

import gzip
from datetime import date

import numpy as np
import pytest

from starweave.concurrency import run_concurrently
from starweave.operators.model import FactorModel, Settings
from starweave.plans import end_to_end, loading_sql, nightly
from starweave.sources.store import VersionedStore
from tests import checks, sites
from tests.runs import parametrize_runs

TRAIN_HASH_THRESHOLDS = {
    end_to_end.recommend_fixed_model: "cccc",
    end_to_end.recommend_tuned_model: "b333",
}


def read_exported_ratings(data_dir):
    columns, rows = checks.run_sql(data_dir, loading_sql.REVIEW_LINE_STATUSES)
    return [dict(zip(columns, row)) for row in rows if row[1] == "ok"]


def index_ids_by_frequency(ratings, key):
    counts = checks.count_by_key(ratings, key)
    return {
        id_: n
        for n, id_ in enumerate(sorted(counts, key=lambda id_: (-counts[id_], id_)))
    }


def names(data_dir, query):
    return {row[0]: row[1] for row in checks.run_sql(data_dir, query)[1]}


@parametrize_runs(*TRAIN_HASH_THRESHOLDS)
def test_each_training_user_gets_three_recommendations_with_names(run):
    data_dir = run.site
    rows = run.rows
    hash_threshold = TRAIN_HASH_THRESHOLDS[run.job]
    ratings = read_exported_ratings(data_dir)
    train, _ = checks.split_at_hash(ratings, hash_threshold)
    train_users, train_businesses = (
        checks.count_by_key(train, key) for key in checks.OTHER_ID_COLUMN
    )
    user_indices, business_indices = (
        index_ids_by_frequency(ratings, key) for key in checks.OTHER_ID_COLUMN
    )
    sorted_users = sorted((user_indices[user], user) for user in train_users)
    expected_order = [(*user, pos) for user in sorted_users for pos in (3, 2, 1)]
    assert [(row.user_no, row.user_id, row.pos) for row in rows] == expected_order

    user_names = names(data_dir, loading_sql.CURRENT_USER_RECORDS)
    business_names = names(data_dir, loading_sql.CURRENT_BUSINESS_RECORDS)
    for row in rows:
        assert row.user_name == user_names.get(row.user_id)
        assert row.business_name == business_names.get(row.business_id)
        assert row.business_no == business_indices[row.business_id]
    business_vectors = {row.business_id: np.array(row.business_vector) for row in rows}
    assert business_vectors.keys() <= train_businesses.keys()
    for user_rows in checks.group_by_key(rows, "user_id").values():
        recs = [(row.business_id, row.score) for row in reversed(user_rows)]
        checks.assert_top_k_scores(
            recs, np.array(user_rows[0].user_vector), business_vectors
        )


@parametrize_runs(*TRAIN_HASH_THRESHOLDS)
def test_report_and_recommendations_match_saved_model(spark, run):
    ratings = read_exported_ratings(run.site)
    version = VersionedStore(spark, run.out_dir).latest()
    train, test = checks.split_at_hash(ratings, TRAIN_HASH_THRESHOLDS[run.job])
    model = FactorModel.load(version)
    report = version.facts
    loss_params = {"reg": model.settings.reg, "nonnegative": model.settings.nonnegative}
    users, businesses = checks.assert_fitted(
        model.vectors().collect(), train, **loss_params
    )

    recs_by_user = dict(version.table("lists").collect())
    assert recs_by_user.keys() == users.keys()
    for user, recs in recs_by_user.items():
        checks.assert_top_k_scores(recs, users[user], businesses)

    n_lines = len(sites.read_rows(run.site, "review_lines"))
    assert report["lines_left_out"]["review_lines"] == n_lines - len(ratings)
    assert len(report.get("grid", [])) == (8 if model.settings.nonnegative else 0)
    errors = checks.errors(test, users, businesses)
    assert report["n_tested"] == len(errors)
    assert report["test_rmse"] == pytest.approx(
        checks.root_mean_square(errors), rel=1e-5
    )

    def compute_user_metrics(user, user_ratings):
        matched_ratings = (
            (x["business_id"], x["stars"])
            for x in user_ratings
            if x["business_id"] in businesses
        )
        return checks.compute_ranking_metrics(
            [(*x, businesses[x[0]] @ users[user]) for x in matched_ratings]
        )

    metrics = (
        compute_user_metrics(*item)
        for item in checks.group_by_key(test, "user_id").items()
        if item[0] in users
    )
    mean_metrics = np.mean(list(filter(None, metrics)), axis=0)
    reported_metrics = report["mean_avg_precision"], report["precision_at_3"]
    assert reported_metrics == pytest.approx(mean_metrics, abs=2e-3)


def test_text_files_give_the_same_recommendations_as_archived_lines(
    spark, odd_site, tmp_path
):
    for table in ("review_lines", "reviewer_lines", "business_lines"):
        rows = sorted(sites.read_rows(odd_site, table), key=lambda row: row["line_id"])
        lines = [f"{row['line'] or ''}\n".encode() for row in rows]
        table_dir = tmp_path / f"{table}.json"
        table_dir.mkdir()
        (table_dir / "part-1.json").write_bytes(b"".join(lines[:20]))
        (table_dir / "part-2.json.gz").write_bytes(gzip.compress(b"".join(lines[20:])))
    text_rows, archive_rows = run_concurrently(
        spark,
        lambda: end_to_end.recommend_fixed_model(spark, str(tmp_path)).collect(),
        lambda: end_to_end.recommend_fixed_model(spark, odd_site).collect(),
    )
    assert [row[:7] for row in text_rows] == [row[:7] for row in archive_rows]


@parametrize_runs(
    end_to_end.recommend_fixed_model, on=["odd"], half_sample=True, preview=True
)
def test_half_sample_preview_returns_first_three_users(run):
    assert [row[:2] for row in run.rows] == [
        (user, pos) for user in range(3) for pos in (3, 2, 1)
    ]


def test_nightly_job_resumes_preserves_indices_and_rejects_worse_models(
    spark, odd_site, tmp_path, monkeypatch
):
    state_dir = str(tmp_path / "state")
    monday = date(2025, 1, 6)
    tuesday = date(2025, 1, 7)

    def fail_before_publish(*_):
        raise ConnectionError("stopped before publishing")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(nightly, "named_recommendations", fail_before_publish)
        nightly.nightly_retrain_and_publish(spark, odd_site, state_dir, monday)
    assert VersionedStore(spark, f"{state_dir}/published").latest() is None

    monday_rows = nightly.nightly_retrain_and_publish(
        spark, odd_site, state_dir, monday
    ).collect()
    assert len(VersionedStore(spark, f"{state_dir}/ratings").versions()) == 2
    for store_name in ("dictionary", "models", "decisions"):
        labels = [
            version.label
            for version in VersionedStore(spark, f"{state_dir}/{store_name}").versions()
        ]
        assert labels == ["initial", "night-2025-01-06"]
    assert (
        monday_rows[0].promoted
        and monday_rows[0].challenger_rmse < monday_rows[0].current_rmse
    )
    rated_pairs = {
        row[1:3] for row in checks.run_sql(odd_site, loading_sql.MERGED_RATINGS)[1]
    }
    assert not rated_pairs & {(row.user_id, row.business_id) for row in monday_rows}
    assert {row.user_name for row in monday_rows if row.user_id == "u21"} == {"New"}
    assert "newcomer0" in {row.user_id for row in monday_rows}

    review = {
        "review_id": "late",
        "user_id": "latecomer",
        "business_id": "famous",
        "stars": 5,
    }
    next_export = sites.write_dataset(
        tmp_path / "next", review_lines=sites.make_line_rows([review])
    )
    monkeypatch.setattr(nightly, "NIGHTLY_GRID", [Settings(rank=1, reg=50.0)])
    tuesday_rows = nightly.nightly_retrain_and_publish(
        spark, next_export, state_dir, tuesday
    ).collect()
    assert not tuesday_rows[0].promoted
    assert (
        VersionedStore(spark, f"{state_dir}/published").latest().facts["serving"]
        == "night-2025-01-06"
    )
    old_indices, new_indices = (
        {row.user_id: row.user_no for row in rows}
        for rows in (monday_rows, tuesday_rows)
    )
    assert new_indices == old_indices | {"latecomer": new_indices["latecomer"]}
    assert new_indices["latecomer"] > max(old_indices.values())
    served_businesses = (
        VersionedStore(spark, f"{state_dir}/serving")
        .latest()
        .table("business")
        .collect()
    )
    assert {row.id for row in served_businesses} == {
        business for _, business in rated_pairs
    }
    n_merged = len(checks.run_sql(odd_site, loading_sql.MERGED_RATINGS)[1])
    assert sum(row.n_ratings for row in served_businesses) == n_merged + 1
