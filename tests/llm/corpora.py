"""Helpers for building small test corpora. All of their text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = Sequence[tuple[int | None, str | None]]

SYLLABLES = {
    "en": ["th", "er", "ing", "an", "on", "wh", "ly", "sh", "ea", "tion"],
    "de": ["sch", "ei", "ung", "ä", "ß", "pf", "keit", "ge", "ü", "tz"],
    "ru": ["ст", "ов", "ни", "ко", "ра", "щ", "ый", "по", "да", "же"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc start end count key kind token line lines line_no place size fingerprint label stays "
    "prediction pool prompt ids rank anchor digest sieve_row sieve_words removed_key _removed"
).split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty and blank texts, a null id, a duplicate row, and one id with two texts."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t\r\n"),
        (9003, "😀 İß 漢字 \x00"),
        (None, generate_text(9004, 70)),
        (9005, generate_text(9005, 70)),
        (9005, generate_text(9005, 70)),
        (9006, generate_text(9006, 70)),
        (9006, generate_text(9007, 70)),
    ]


def create_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a multi-partition ``doc_id, text`` DataFrame with extra, conflicting column names."""
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")}
    )


def has_its_extras(row) -> bool:
    return all(row[name] == "extra" for name in (*CONFLICTING_COLUMN_NAMES, "odd.name"))


def read_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that two collections hold the same rows in any order, counting duplicates."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    assert actual == expected, (
        list(actual - expected)[:3],
        list(expected - actual)[:3],
    )


def edit_distance(a: Sequence, b: Sequence, anywhere: bool = False) -> int:
    """Return the edit distance from ``a`` to ``b``, or to its closest substring if ``anywhere``."""
    costs = [0 if anywhere else n for n in range(len(b) + 1)]
    for x in a:
        prev_costs, costs = costs, [costs[0] + 1]
        for n, y in enumerate(b):
            costs.append(
                min(prev_costs[n] + (x != y), prev_costs[n + 1] + 1, costs[n] + 1)
            )
    return min(costs) if anywhere else costs[-1]
