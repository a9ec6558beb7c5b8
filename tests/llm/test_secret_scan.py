"""Test known secret patterns against Python's ``re`` and check randomness test rejection rates.

All credentials in this file are fake.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm import jobs
from starweave.llm.corpus import store
from starweave.llm.randomness import ENCODINGS, filter_random_tokens, with_p_values
from starweave.llm.secret_scan import find_secrets
from starweave.llm.spans import redact
from tests.llm.corpora import (
    create_documents_df,
    has_its_extras,
    make_edge_case_rows,
    assert_same_rows,
    read_sample_texts,
)
from tests.runs import parametrize_runs

SECRET_KEYWORD_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
KNOWN_SECRET_PATTERNS = {
    "assign": (SECRET_KEYWORD_PATTERN + r"""["']? *[:=] *["']?([\w+/.=-]+)""", 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
RANDOM_TOKEN = "q7Zp2XvL9mKd4RwB8sYn3TcJ6hFg1NaE"


def find_known_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in KNOWN_SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_p_values(spark, tokens):
    tokens_df = spark.createDataFrame([(token,) for token in tokens], "token string")
    return {row.token: row for row in with_p_values(tokens_df).collect()}


def test_finds_known_patterns_without_python_udfs(spark, either_path, written):
    rng = random.Random(0)
    parts = ["token", "PassWd", "api_key", "=", ": ", "'", " ", "😀", "\n", "AKIA"]
    parts += ["0123ABCD", "ſecret", "0123456789abcdef", "x", "token=token: abcdefghij"]
    rows = [(n, "".join(rng.choices(parts, k=60))) for n in range(150)]
    rows += [
        (None, "secret=12345678"),
        *[(200, "é token:abcdefgh " * 20_000)] * 2,
        *make_edge_case_rows(),
    ]
    result = find_secrets(create_documents_df(spark, rows)).collect()
    assert len(result) == len(rows) and all(map(has_its_extras, result))
    for row in result:
        actual = ((x.kind, x.start, x.end) for x in row.secrets if x.kind != "random")
        assert_same_rows(actual, find_known_secret_spans(row.text))
    assert written and not any(
        "Python" in table.plan or "Arrow" in table.plan for table in written
    )


def test_flags_random_tokens_and_ignores_structured_tokens(spark):
    benign_text = (
        "internationalisationally AbstractSingletonProxyFactoryBean /usr/local/share/documentation "
        "12345678901234567890123 ------------------------ very_long_name_of_a_variable"
    )
    rows = [(1, f"key {RANDOM_TOKEN}."), (2, f"token={RANDOM_TOKEN}"), (3, benign_text)]
    redacted_df = redact(find_secrets(create_documents_df(spark, rows)), "secrets", "*")
    actual_df = redacted_df.select("doc_id", F.array_join("secrets.kind", ","), "text")
    assert_same_rows(
        actual_df.collect(),
        [(1, "random", "key *."), (2, "assign", "*"), (3, "", benign_text)],
    )


def test_each_randomness_test_detects_its_target_pattern(spark):
    alphabet = ENCODINGS["base62"][1]
    alternating = "".join(a + b for a, b in zip(alphabet, alphabet[::-1]))[:62]
    skewed, letters = "a1Zq9B" * 10, alphabet[36:]
    p_values = compute_p_values(spark, [alphabet, alternating, skewed, letters])
    assert p_values[alphabet].p_serial < 1e-6 < 0.5 < p_values[alphabet].p_symbols
    assert p_values[alternating].p_runs < 1e-6 < 0.5 < p_values[alternating].p_classes
    assert p_values[skewed].p_symbols < 1e-6
    assert p_values[letters].p_classes < 1e-6 < 0.5 < p_values[letters].p_symbols


def test_random_token_rejection_rate_matches_significance_level(spark):
    rng = random.Random(0)
    encoding_by_token = {
        "".join(rng.choices(alphabet, k=200)): name
        for name, (_, alphabet) in ENCODINGS.items()
        for _ in range(200)
    }
    rows = compute_p_values(spark, encoding_by_token).values()
    assert (
        np.mean([row.encoding == encoding_by_token[row.token] for row in rows]) > 0.99
    )
    for column in ("p_symbols", "p_classes", "p_runs", "p_serial"):
        assert np.mean([row[column] < 0.1 for row in rows]) == pytest.approx(
            0.1, abs=0.03
        )


def test_controls_false_discovery_rate_per_length_bucket(spark):
    short_rows = [("a" * 20, p) for p in (0.02, 0.3, 0.6, 0.9)]
    long_rows = [("a" * 40, p) for p in (0.0, 0.03, 0.031, 0.9)]
    p_values_df = spark.createDataFrame(
        short_rows + long_rows, "token string, p double"
    )
    random_df = filter_random_tokens(
        store(p_values_df.withColumn("encoding", F.lit("hex"))), 0.05
    )
    assert_same_rows(random_df.drop("encoding").collect(), [*short_rows, long_rows[-1]])


@parametrize_runs(jobs.scan_for_secrets, on=["sample"])
def test_job_reports_known_pattern_counts_spans_and_digest(run):
    texts = read_sample_texts(run.site)
    assert len(run.rows) == len(texts) and any(
        row.n_assign and row.n_hex for row in run.rows
    )
    for row in run.rows:
        spans = find_known_secret_spans(texts[row.doc_id])
        labels = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert [*row[1:4]] == [
            sum(span[0] == kind for span in spans) for kind in KNOWN_SECRET_PATTERNS
        ]
        assert [
            x for x in row.spans.split(",") if x and not x.startswith("random")
        ] == labels
