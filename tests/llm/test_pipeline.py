"""Tests for each pipeline stage, the end-to-end pipeline, and all jobs on an empty corpus."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starweave.concurrency import run_concurrently
from starweave.llm import jobs
from starweave.llm.corpus import read_documents, store
from tests.llm.corpora import (
    has_its_extras,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)

BENCHMARK_TEXT = generate_text(0, 30)


def write_corpus(data_dir, rows):
    columns = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    schema = pa.schema(columns | {"source": pa.string(), "n_chars": pa.int64()})
    records = [dict(zip(columns, row)) | {"n_chars": len(row[1] or "")} for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.fixture
def corpus(tmp_path):
    footer = generate_text(99, 10)
    rows = [
        (n, f"{generate_text(n, 200, lang)}\n{footer}", lang)
        for n, lang in [(1, "en"), (2, "de")]
    ]
    rows += [(3, generate_text(3, 20_000), "en"), (None, generate_text(4, 50), None)]
    rows += [(5, generate_text(5, 50), "en")] * 2
    rows += [(10, None, "en"), (11, "12 345", None), (12, "", "de")]
    rows += [
        (20, rows[0][1], "en"),
        (30, f"{generate_text(3, 20_000)} and two more words", "en"),
    ]
    return write_corpus(
        tmp_path,
        [
            *rows,
            (
                40,
                f"{generate_text(40, 99)} {BENCHMARK_TEXT} {generate_text(41, 99)}",
                "en",
            ),
        ],
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus):
    docs = with_conflicting_columns(read_documents(spark, corpus))
    docs = docs.withColumns(
        {name: F.lit(0) for name in ("score", "lang_pred", "removed", "leaks")}
    )
    dtypes = docs.dtypes
    remaining_ids = [1, 2, 3, None, 5, 5, 10, 11, 12, 20, 30, 40]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[10, 11, 12], [20], [5, 30], [40]]
    ):
        docs = store(stage(spark, docs, corpus))
        rows = docs.collect()
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert_same_rows((row[:1] for row in rows), zip(remaining_ids))
        assert docs.dtypes == dtypes and all(map(has_its_extras, rows))
        assert all(row.n_chars == len(row.text) for row in rows)
    assert [row.text for row in rows if row.doc_id == 2] == [
        generate_text(2, 200, "de")
    ]


def test_line_dedup_handles_many_lines_in_linear_time(spark, tmp_path):
    text = "".join(f"the same long line\nshort\n{n}\n" for n in range(50_000))
    docs = read_documents(spark, write_corpus(tmp_path, [(1, text, "en")]))
    (row,) = corpus_pipeline.strip_repeated_lines(spark, docs, str(tmp_path)).collect()
    assert row.text == "the same long line\nshort\n" + "".join(
        f"{n}\n" for n in range(50_000)
    )


def test_line_dedup_fully_drops_duplicate_document_with_short_line(spark, tmp_path):
    text = f"{generate_text(1, 40)}\nThe end.\n\n{generate_text(2, 40)}"
    data_dir = write_corpus(tmp_path, [(1, text, "en"), (2, text, "en")])
    deduped_df = corpus_pipeline.strip_repeated_lines(
        spark, read_documents(spark, data_dir), data_dir
    )
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), [(1, text)])


def test_detects_benchmark_leak_truncated_by_line_dedup(spark, tmp_path):
    question = " ".join(BENCHMARK_TEXT.split()[:18])
    answer = " ".join(BENCHMARK_TEXT.split()[18:])
    rows = [
        (1, f"{generate_text(1, 99)}\n{answer}", "en"),
        (2, f"{question}\n{answer}", "en"),
    ]
    data_dir = write_corpus(tmp_path, rows)
    deduped_df = corpus_pipeline.strip_repeated_lines(
        spark, read_documents(spark, data_dir), data_dir
    )
    clean_df = corpus_pipeline.drop_benchmark_leaks(spark, store(deduped_df), data_dir)
    assert [row.doc_id for row in clean_df.collect()] == [1]


def test_pipeline_packs_documents_that_pass_all_stages(spark, corpus):
    chunks = corpus_pipeline.run(spark, corpus).collect()
    assert_same_rows(
        (chunk[:1] for chunk in chunks if chunk.start == 0), zip([1, 2, 3, None, 5])
    )


def test_empty_corpus_returns_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [])
    empty_labels_df = spark.sql(
        "SELECT 'a' AS text, array(named_struct('kind', 'a')) AS spans LIMIT 0"
    )
    all_jobs = [
        corpus_pipeline.run,
        lambda *_: jobs.build_pii_report(
            read_documents(spark, data_dir), empty_labels_df
        ),
        *(jobs.scan_for_secrets, jobs.predict_languages, jobs.flag_benchmark_leaks),
        *(jobs.find_exact_duplicates, jobs.find_near_duplicates, jobs.pack_documents),
        *(jobs.dedup_lines, jobs.dedup_passages, jobs.dedup_substrings),
    ]
    tasks = (
        lambda job=job: job(spark.newSession(), data_dir).collect() for job in all_jobs
    )
    assert run_concurrently(spark, *tasks) == [[]] * len(all_jobs)
