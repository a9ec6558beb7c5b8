"""Test vector search in isolation against brute-force scoring of all pairs."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from starweave import limits
from starweave.functions import nearest
from starweave.operators import search
from starweave.operators.recommendations import (
    nearest_by_cosine,
    nearest_by_dot_product,
)
from starweave.operators.search import EXACT_TIES_MARGIN, VectorIndex

SMALL_INTEGER_FLOATS = st.integers(-4, 4).map(float)
matrices = arrays(
    float, st.tuples(st.integers(1, 12), st.just(3)), elements=SMALL_INTEGER_FLOATS
)
# The memory pool must outlive every array allocated from it.
COUNTING_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


def make_vector_table(vectors: np.ndarray, **columns) -> pa.Table:
    return pa.table({"id": range(len(vectors)), "vector": vectors.tolist(), **columns})


def brute_force_top_k(query, items, k, excluded=()):
    ranking = np.argsort(-(items @ query).round(9), kind="stable")
    return ranking[~np.isin(ranking, list(excluded))][:k].tolist()


@settings(deadline=None, database=None)
@given(queries=matrices, items=matrices)
def test_bounding_ball_pruning_keeps_cell_with_best_match(queries, items):
    best_scores = (queries @ items.T).max(axis=1)
    table = make_vector_table(queries, floor=best_scores)
    candidates = nearest.find_candidate_cells(
        table, nearest.BoundingBalls.around([items]), EXACT_TIES_MARGIN
    )
    assert [(len(rows), cells.tolist()) for rows, cells in candidates] == [
        (len(queries), [0])
    ]


VECTOR_GENERATORS = {
    "tied": lambda rng, n: rng.integers(-6, 7, (n, 3)).astype(float),
    "huge and tied": lambda rng, n: rng.integers(-6, 7, (n, 3)) * 2.0**20,
    "unit": lambda rng, n: (x := rng.normal(size=(n, 3)))
    / np.hypot.reduce(x, 1)[:, None],
    "long tailed": lambda rng, n: 1 + rng.standard_cauchy((n, 2)),
    "single": lambda rng, n: rng.normal(size=(n, 1)),
    "wide": lambda rng, n: rng.normal(size=(n, 24)),
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_large_block_search_matches_brute_force(shape):
    rng = np.random.default_rng(0)
    items, queries = (VECTOR_GENERATORS[shape](rng, n) for n in (9000, 1100))
    excluded = [
        brute_force_top_k(query, items, query_id % 4)
        for query_id, query in enumerate(queries)
    ]
    table = make_vector_table(
        queries, floor=[-np.inf] * len(queries), excluded=excluded
    )
    block = nearest.VectorBlock(
        make_vector_table(items).take(rng.permutation(len(items)))
    )
    results = block.best_matches(table, 4, EXACT_TIES_MARGIN).to_pylist()
    assert [[match["id"] for match in matches] for matches in results] == [
        brute_force_top_k(query, items, 4, excluded_ids)
        for query, excluded_ids in zip(queries, excluded)
    ]


def test_exclusion_memory_does_not_scale_with_block_size():
    items = np.random.default_rng(3).normal(size=(100_000, 3))
    item_ids = pa.array([f"é{n}" if n % 2 else f"z{n}" for n in range(len(items))])
    block = nearest.VectorBlock(make_vector_table(items, id=item_ids))
    top_ids = item_ids.take(brute_force_top_k(items[0], items, 9)).to_pylist()
    query = make_vector_table(
        items[:1], floor=[-np.inf], excluded=[[*top_ids[:6], "z0", "é99999"]]
    )
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(COUNTING_POOL)
    try:
        (matches,) = block.best_matches(query, 3, EXACT_TIES_MARGIN).to_pylist()
    finally:
        pa.set_memory_pool(original_pool)
    assert [match["id"] for match in matches] == top_ids[6:]
    assert COUNTING_POOL.max_memory() < item_ids.nbytes / 10


def test_search_is_exact_with_ties_zero_vectors_and_long_exclusion_lists(
    spark, either_path
):
    rng = np.random.default_rng(1)
    items, queries = (rng.integers(-3, 4, (n, 3)).astype(float) for n in (150, 60))
    items[:50], items[50], queries[0] = items[0], 0, 0
    excluded = {
        1: range(150),
        2: range(148),
        3: brute_force_top_k(queries[3], items, 100),
    }
    pairs = [
        (query, item) for query, ids in excluded.items() for item in [*ids, *ids, 999]
    ]

    index = VectorIndex(spark.createDataFrame(make_vector_table(items)))
    results_df = index.search(
        spark.createDataFrame(make_vector_table(queries)),
        4,
        spark.createDataFrame(pairs, "id bigint, match_id bigint"),
        EXACT_TIES_MARGIN,
    )
    assert {
        row.id: [match.id for match in row.matches] for row in results_df.collect()
    } == {
        query_id: brute_force_top_k(query, items, 4, excluded.get(query_id, ()))
        for query_id, query in enumerate(queries)
    }


def test_irrelevant_exclusions_are_pruned_before_aggregation(spark, monkeypatch):
    session = spark.newSession()
    build_lists = search._exclusion_lists
    row_counts = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(
        search,
        "_exclusion_lists",
        lambda *args: row_counts.append(args[0].count()) or build_lists(*args),
    )
    vectors_df = session.createDataFrame(
        make_vector_table(np.arange(1.0, 201)[:, None])
    )
    pairs = [(query, item) for query in range(200) for item in range(10)] + [
        (7, 199),
        (7, 197),
    ]
    excluded_df = session.createDataFrame(pairs, "id bigint, match_id bigint")
    results = VectorIndex(vectors_df).search(vectors_df, 2, excluded_df).collect()
    assert sorted((row.id, [match.id for match in row.matches]) for row in results) == [
        (query, [198, 196] if query == 7 else [199, 198]) for query in range(200)
    ]
    assert sum(row_counts) < len(pairs) / 20


def test_loading_broadcast_block_does_not_copy_buffers(spark):
    items = np.random.default_rng(2).normal(size=(200_000, 3))
    broadcast = search._broadcast_objects(
        spark, {0: nearest.VectorBlock(make_vector_table(items))}
    )
    n_bytes = sum(map(len, broadcast.value[1]))
    tracemalloc.start()
    try:
        block = search._load_broadcast_objects(broadcast)[0]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < n_bytes / 8
    query = make_vector_table(items[:1], floor=[-np.inf], excluded=[[]])
    (matches,) = block.best_matches(query, 3, EXACT_TIES_MARGIN).to_pylist()
    assert [match["id"] for match in matches] == brute_force_top_k(items[0], items, 3)


def test_materialized_rows_scale_linearly_for_high_dimensional_vectors(spark, written):
    session, row_counts = spark.newSession(), []
    session.conf.set(limits.SEARCH_BROADCAST_BYTES.setting, "20000")
    session.conf.set(limits.SEARCH_CELL_SIZE.setting, "50")
    for size in (700, 1400):
        vectors = np.random.default_rng(size).normal(size=(size, 64))
        results = nearest_by_dot_product(
            session.createDataFrame(make_vector_table(vectors))
        ).collect()
        assert [row.match_id for row in sorted(results)] == [
            match_id
            for n, query in enumerate(vectors)
            for match_id in brute_force_top_k(query, vectors, 3, [n])
        ]
        row_counts.append(sum(table.n_rows for table in written))
        written.clear()
    assert row_counts[1] < 2.2 * row_counts[0]


def test_cosine_search_never_matches_zero_vectors(spark, either_path):
    vectors = np.array([[0.0, 0.0], [1.0, 0.0], [-5.0, 0.0], [3.0, 3.0]])
    results = nearest_by_cosine(
        spark.createDataFrame(make_vector_table(vectors))
    ).collect()
    neighbours = {row.id: [match.id for match in row.matches] for row in results}
    assert neighbours == {0: [], 1: [3, 2], 2: [3, 1], 3: [1, 2]}


def test_k_must_be_positive(spark):
    vectors_df = spark.createDataFrame(make_vector_table(np.eye(2)))
    with pytest.raises(ValueError, match="positive"):
        VectorIndex(vectors_df).search(vectors_df, 0)
