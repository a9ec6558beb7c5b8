"""Brute-force reference implementations and assertion helpers."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import Row

from tests.sites import SCHEMAS, read_rows

Vectors = dict[str, np.ndarray]
OTHER_ID_COLUMN = {"user_id": "business_id", "business_id": "user_id"}
CUTOFF = date(2024, 1, 1)


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def read_valid_ratings(data_dir: str) -> list[dict]:
    return [
        review
        for review in read_rows(data_dir, "reviews")
        if None not in (review["user_id"], review["business_id"], review["stars"])
        and 1 <= review["stars"] <= 5
    ]


def split_at_hash(
    ratings: Sequence[dict], cutoff: str = "cccc"
) -> tuple[list[dict], list[dict]]:
    below = [rating for rating in ratings if md5(rating["review_id"]) < cutoff]
    return below, [rating for rating in ratings if md5(rating["review_id"]) >= cutoff]


def before_cutoff(ratings: Sequence[dict]) -> list[dict]:
    return [rating for rating in ratings if rating["delivered_on"] < CUTOFF]


def count_by_key(ratings: Iterable[dict], key: str) -> dict[str, int]:
    return dict(Counter(rating[key] for rating in ratings))


def group_by_key(ratings: Iterable[dict], key: str) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for rating in ratings:
        groups[rating[key]].append(rating)
    return groups


def get_values_by_id(rows: Iterable[Row], side: str, name: str) -> dict:
    return {row.id: row[name] for row in rows if row.side == side}


def extract_vectors(
    rows: Sequence[Row], name: str = "vector"
) -> tuple[Vectors, Vectors]:
    """Return the user and business vectors from a table with one row per side and id."""
    assert len({(row.side, row.id) for row in rows}) == len(rows)
    return tuple(
        {
            key: np.array(vector)
            for key, vector in get_values_by_id(rows, side, name).items()
            if vector
        }
        for side in ("user", "business")
    )


def init_vectors_from_hash(ratings: Iterable[dict], rank: int) -> Vectors:
    digests = {
        rating["user_id"]: bytes.fromhex(md5(rating["user_id"])) for rating in ratings
    }
    return {
        user: (np.array(list(digest[:rank])) + 1) / 256
        for user, digest in digests.items()
    }


def solve_ridge(
    features: np.ndarray, targets: np.ndarray, reg: float, nonnegative: bool
):
    """Solve ridge regression as augmented least squares, trying all active sets if ``nonnegative``."""
    rank = features.shape[1]
    design = np.vstack([features, reg**0.5 * np.eye(rank)])
    rhs = np.concatenate([targets, np.zeros(rank)])
    if not nonnegative:
        return np.linalg.lstsq(design, rhs)[0]
    candidates = [np.zeros(rank)]
    for free_dims in (
        list(dims) for n in range(1, rank + 1) for dims in combinations(range(rank), n)
    ):
        candidates.append(np.zeros(rank))
        candidates[-1][free_dims] = np.linalg.lstsq(design[:, free_dims], rhs)[0].clip(
            0
        )
    return min(candidates, key=lambda vector: np.sum((design @ vector - rhs) ** 2))


def best_vectors(
    ratings: Sequence[dict],
    key: str,
    fixed_vectors: Vectors,
    reg=0.01,
    nonnegative=False,
) -> Vectors:
    """Solve for each id's vector with the other side's vectors held fixed (one ALS half-step)."""
    matched_ratings = (
        rating for rating in ratings if rating[OTHER_ID_COLUMN[key]] in fixed_vectors
    )
    return {
        entity_id: solve_ridge(
            np.array(
                [
                    fixed_vectors[rating[OTHER_ID_COLUMN[key]]]
                    for rating in entity_ratings
                ]
            ),
            np.array([rating["stars"] for rating in entity_ratings]),
            reg * len(entity_ratings),
            nonnegative,
        )
        for entity_id, entity_ratings in group_by_key(matched_ratings, key).items()
    }


def run_als_sweep(
    ratings: Sequence[dict], users: Vectors, **options
) -> tuple[Vectors, Vectors]:
    businesses = best_vectors(ratings, "business_id", users, **options)
    return best_vectors(ratings, "user_id", businesses, **options), businesses


def errors(ratings: Iterable[dict], users: Vectors, businesses: Vectors) -> np.ndarray:
    """Return residuals (stars minus prediction) for ratings whose user and business have vectors."""
    return np.array(
        [
            rating["stars"]
            - users[rating["user_id"]] @ businesses[rating["business_id"]]
            for rating in ratings
            if rating["user_id"] in users and rating["business_id"] in businesses
        ]
    )


def root_mean_square(values: Iterable[float]) -> float:
    return float(np.sqrt(np.mean(np.square(list(values)))))


def total_loss(ratings: Sequence[dict], users: Vectors, businesses: Vectors) -> float:
    factors = [
        np.r_[users[rating["user_id"]], businesses[rating["business_id"]]]
        for rating in ratings
    ]
    return np.sum(errors(ratings, users, businesses) ** 2) + 0.01 * np.sum(
        np.square(factors)
    )


def compute_ranking_metrics(
    scored: Iterable[tuple[str, float, float]],
) -> tuple[float, float] | None:
    """Compute average precision and precision@3 from one user's ``business, stars, prediction``."""
    relevant = {business for business, stars, _ in scored if stars > 2}
    ranking = sorted({(-prediction, business) for business, _, prediction in scored})
    hit_ranks = [
        rank for rank, (_, business) in enumerate(ranking, 1) if business in relevant
    ]
    if not hit_ranks:
        return None
    precisions = [n_hits / rank for n_hits, rank in enumerate(hit_ranks, 1)]
    return float(np.mean(precisions)), sum(rank <= 3 for rank in hit_ranks) / 3


def assert_vectors_close(actual: Vectors, expected: Vectors) -> None:
    assert actual.keys() == expected.keys()
    assert actual
    np.testing.assert_allclose(
        list(actual.values()), [expected[key] for key in actual], atol=2e-4
    )


def assert_fitted(
    rows: Sequence[Row], ratings: Sequence[dict], name: str = "vector", **options
):
    """Assert that the rows hold a model fitted to the ratings, and return its vectors."""
    users, businesses = extract_vectors(rows, name)
    assert businesses.keys() == count_by_key(ratings, "business_id").keys()
    assert np.any(list(businesses.values()))
    assert_vectors_close(users, best_vectors(ratings, "user_id", businesses, **options))
    return users, businesses


def assert_top_k_ids(
    ids: Sequence, query: np.ndarray, candidates: Mapping, k: int = 3
) -> None:
    """Assert that ``ids`` are the top-k candidates by descending score, with ties in any order."""
    scores = np.reshape(list(candidates.values()), (-1, len(query))) @ query
    assert len(set(ids)) == len(ids)
    top_scores = sorted(scores, reverse=True)[:k]
    assert [candidates[key] @ query for key in ids] == pytest.approx(
        top_scores, abs=1e-4
    )


def assert_top_k_scores(
    entries: Sequence, query: np.ndarray, candidates: Mapping, k=3
) -> None:
    """Apply :func:`assert_top_k_ids` to ``id, score`` entries and also verify their scores."""
    assert_top_k_ids([entry[0] for entry in entries], query, candidates, k)
    expected_scores = [candidates[entry[0]] @ query for entry in entries]
    assert [entry[1] for entry in entries] == pytest.approx(expected_scores, abs=1e-4)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = f"{data_dir}/{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""

    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, nan_ok=True)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
