"""Test streams over multiple batches, with a failure between a write and its checkpoint commit."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from starweave.plans import loading_sql
from starweave.sources.changelog import AppendTable
from starweave.sources.scratch import materialize
from starweave.sources.store import VersionedStore
from starweave.sources.tables import stream_table
from starweave.streaming import feeds, jobs, jobs_sql
from tests import checks, sites


@pytest.fixture
def replay(spark, odd_site, tmp_path, monkeypatch, settings):
    """Provide a runner that streams an `odd_site` table in two parts and returns the output after each."""
    settings({"spark.sql.shuffle.partitions": "2"})
    original_write = AppendTable.write

    def write_then_fail(table, rows, label, **metadata):
        original_write(table, rows, label, **metadata)
        raise ConnectionError("stopped after storing the batch")

    def run(job, source_table: str, is_history=lambda row: False):
        data_dir = tmp_path / "data"
        out_dir = str(tmp_path / "out")
        for table in sites.SCHEMAS.keys() - {source_table}:
            sites.write_rows(
                data_dir / f"{table}.parquet", table, sites.read_rows(odd_site, table)
            )
        all_rows = sites.read_rows(odd_site, source_table)
        new_rows = [row for row in all_rows if not is_history(row)]

        write_input_file(
            data_dir, source_table, "history", list(filter(is_history, all_rows))
        )
        write_input_file(data_dir, source_table, "first", new_rows[1::2])
        initial_rows = job(spark, str(data_dir), out_dir).collect()
        write_input_file(data_dir, source_table, "second", new_rows[::2])
        expected_failure = pytest.raises(StreamingQueryException, match="stopped")
        with monkeypatch.context() as patch, expected_failure:
            patch.setattr(AppendTable, "write", write_then_fail)
            job(spark, str(data_dir), out_dir)
        write_input_file(data_dir, source_table, "third", [])
        return initial_rows, job(spark, str(data_dir), out_dir).collect()

    return run


def write_input_file(data_dir: Path, table: str, name: str, rows: list[dict]) -> None:
    if table == "review_lines":
        path = data_dir / "review_lines.jsonl" / f"{name}.jsonl"
        path.parent.mkdir(exist_ok=True)
        path.write_text("".join(f"{row['line'] or ''}\n" for row in rows))
    else:
        sites.write_rows(data_dir / f"{table}.parquet" / f"{name}.parquet", table, rows)


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.stream_latest_ratings, jobs_sql.LATEST_RATINGS),
        (jobs.stream_weekly_business_ratings, jobs_sql.WEEKLY_BUSINESS_RATINGS),
    ],
    ids=["latest", "weekly"],
)
def test_batches_and_restarts_do_not_change_the_result(
    replay, odd_site, job, statement
):
    _, final_rows = replay(job, "reviews")
    checks.assert_same_rows(final_rows, checks.run_sql(odd_site, statement)[1])


def test_pretrained_model_daily_errors_survive_restarts(replay, odd_site):
    _, final_rows = replay(
        jobs.stream_error_monitor, "reviews", lambda row: checks.before_cutoff([row])
    )
    checks.assert_same_rows(
        final_rows, checks.run_sql(odd_site, jobs_sql.DAILY_ERRORS)[1]
    )


def test_ingest_appends_ratings_and_rejected_lines_exactly_once(
    spark, replay, odd_site, tmp_path
):
    _, final_rows = replay(jobs.stream_review_ingest, "review_lines")
    checks.assert_same_rows(
        final_rows, checks.run_sql(odd_site, jobs_sql.DISTINCT_EXPORTED_RATINGS)[1]
    )
    quarantine = AppendTable(
        spark, f"{tmp_path}/out/quarantine", "status string, line string"
    )
    status_counts = checks.count_by_key(quarantine.read().collect(), "status")
    parsed_rows = checks.run_sql(odd_site, loading_sql.REVIEW_LINE_STATUSES)[1]
    assert status_counts == checks.count_by_key(
        [row for row in parsed_rows if row[1] != "ok"], 1
    )


def test_id_indices_are_contiguous_and_stable(replay, odd_site):
    initial_rows, final_rows = replay(jobs.stream_id_numbers, "reviews")
    for side in ("user", "business"):
        counts = checks.count_by_key(checks.read_valid_ratings(odd_site), f"{side}_id")
        indices = checks.get_values_by_id(final_rows, side, "id_no")
        assert checks.get_values_by_id(final_rows, side, "n_ratings") == counts
        assert sorted(indices.values()) == list(range(len(counts)))
        assert (
            checks.get_values_by_id(initial_rows, side, "id_no").items()
            <= indices.items()
        )
    assert len(initial_rows) < len(final_rows)


def test_backlog_is_processed_in_batches_across_snapshots(
    spark, odd_site, tmp_path, monkeypatch
):
    monkeypatch.setattr("starweave.sources.tables.BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr("starweave.sources.changelog.BATCHES_PER_SNAPSHOT", 1)
    rows = jobs.stream_id_numbers(spark, odd_site, str(tmp_path)).collect()
    labels = [
        version.label for version in VersionedStore(spark, str(tmp_path)).versions()
    ]
    assert labels == ["batch-0", "batch-1", "_snapshot", "batch-2", "_snapshot"]
    counts = checks.count_by_key(checks.read_valid_ratings(odd_site), "user_id")
    assert checks.get_values_by_id(rows, "user", "n_ratings") == counts
    assert sorted(checks.get_values_by_id(rows, "user", "id_no").values()) == list(
        range(len(counts))
    )


def test_user_vectors_fit_all_ratings_against_frozen_business_vectors(replay, odd_site):
    initial_rows, final_rows = replay(jobs.stream_user_vectors, "reviews")
    users, businesses = checks.extract_vectors(final_rows)
    checks.assert_vectors_close(businesses, checks.extract_vectors(initial_rows)[1])
    matched_ratings = [
        x for x in checks.read_valid_ratings(odd_site) if x["business_id"] in businesses
    ]
    checks.assert_vectors_close(
        users, checks.best_vectors(matched_ratings, "user_id", businesses)
    )
    assert checks.get_values_by_id(
        final_rows, "user", "n_ratings"
    ) == checks.count_by_key(matched_ratings, "user_id")


def test_each_request_is_served_exactly_once(replay, odd_site):
    _, final_rows = replay(jobs.stream_answer_requests, "rec_requests")
    request_keys = {
        (x["request_id"], x["user_id"])
        for x in sites.read_rows(odd_site, "rec_requests")
    }
    assert sorted(row[:2] for row in final_rows) == sorted(request_keys)

    ratings = checks.read_valid_ratings(odd_site)
    like_counts = checks.count_by_key(
        {(x["user_id"], x["business_id"]) for x in ratings if x["stars"] > 2}, 1
    )
    popular_ids = sorted(
        like_counts, key=lambda business: (-like_counts[business], business)
    )[:3]
    known_user_rows = [
        row
        for row in final_rows
        if row.user_id in checks.count_by_key(ratings, "user_id")
    ]
    entries = (
        entry
        for row in known_user_rows
        for entry in zip(row.business_ids, row.business_vectors)
    )
    business_vectors = {business: np.array(vector) for business, vector in entries}
    assert 0 < len(known_user_rows) < len(final_rows)
    for row in final_rows:
        if row in known_user_rows:
            assert row.source == "model"
            checks.assert_top_k_ids(
                row.business_ids, np.array(row.user_vector), business_vectors
            )
        else:
            assert row[2:] == ("popular", popular_ids, None, None)


def test_small_request_batch_does_not_shuffle_recommendations(
    spark, settings, odd_site, tmp_path, written
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "100k",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    recs_df = spark.range(100_000).selectExpr(
        "'u' || id AS user_id",
        "array(md5(string(id))) AS business_ids",
        "array(1F) AS user_vector",
        "array(array(1F)) AS business_vectors",
    )
    requests_df = stream_table(spark, odd_site, "rec_requests")
    responses_df = feeds.serve_requests(
        requests_df, str(tmp_path), materialize(recs_df), []
    ).catch_up()
    served_ids = {
        row.user_id for row in responses_df.filter("source = 'model'").collect()
    }
    assert written[-1].n_rows == len(served_ids) > 0
    assert "LeftSemi" in written[-1].plan and "hashpartitioning" not in written[-1].plan
