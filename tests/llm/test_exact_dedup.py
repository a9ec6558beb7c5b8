"""Test exact deduplication against a reference that compares full texts."""

import hashlib
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest

from starweave.llm import jobs, jobs_sql
from starweave.llm.exact_dedup import Chunker, group_exact_duplicates
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
)
from tests.runs import parametrize_runs


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        canonical_id = max((x for x in ids if x is not None), default=None)
        yield from (
            (
                x,
                canonical_id,
                len(ids),
                x == canonical_id,
                hashlib.sha256(text).hexdigest(),
            )
            for x in ids
        )


@pytest.mark.parametrize(
    "bits, either_path", [(63, "small"), (2, "large")], indirect=["either_path"]
)
def test_groups_are_exact_even_when_fingerprints_collide(spark, either_path, bits):
    a = generate_text(1, 200)
    b = generate_text(2, 200)
    long_text = generate_text(3, 40_000)
    rows = [
        (1, a),
        (2, a.upper()),
        (3, a + b),
        (4, b + a),
        (5, a + " "),
        (6, "É"),
        (7, "é"),
    ]
    rows += [
        (8, long_text),
        (9, long_text),
        (10, long_text[:-1] + "!"),
        (None, a),
        *make_edge_case_rows(),
    ]
    rows += [(100 + n, b) for n in range(60)] + [
        (200 + n, f"tiny {n % 20}") for n in range(30)
    ]
    result = group_exact_duplicates(
        create_documents_df(spark, rows), Chunker(256, fingerprint_bits=bits)
    )
    assert_same_rows(result.drop("recipe").collect(), reference_exact_dedup(rows))


def test_chunking_is_lossless_and_content_defined():
    text = generate_text(1, 5000)
    texts = [text, "a new beginning " + text, "x" * 5000, ""]
    original, shifted, uniform, empty = Chunker(128).chunks(pa.array(texts))
    assert [
        b"".join(chunks).decode() for chunks in (original, shifted, uniform, empty)
    ] == texts
    assert len(set(original) - set(shifted)) <= 2 < len(original)
    assert all(32 <= len(chunk) <= 1024 for chunk in original[:-1] + uniform[:-1])


@parametrize_runs(jobs.find_exact_duplicates, on=["sample"])
def test_job_matches_reference_sql(run):
    connection = duckdb.connect()
    connection.read_parquet(f"{run.site}/documents.parquet").create_view("documents")
    expected = connection.sql(jobs_sql.EXACT_DUPLICATE_GROUPS)
    assert run.columns == expected.columns
    assert_same_rows(run.rows, expected.fetchall())
