"""Test benchmark leak detection against exact item-to-document edit distances."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starweave.llm import jobs
from starweave.llm.cgk import CgkEmbedding, substring_edit_distance
from starweave.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from tests.llm.corpora import (
    create_documents_df,
    edit_distance,
    has_its_extras,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
    read_sample_texts,
)
from tests.runs import parametrize_runs


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def words(text):
    return text.replace(".", "").split()


def apply_random_edits(text, n_edits, rng):
    edited = words(text)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(edited)), rng.choice(
            [(0, 1), (1, 1), (1, 0)]
        )
        edited[pos : pos + n_deleted] = ["changed"] * n_inserted
    return " ".join(edited)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=8), st.lists(st.integers(1, 3), max_size=20)
)
def test_substring_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(np.array(pattern), np.array(text)) == edit_distance(
        pattern, text, True
    )


def test_repetitions_increase_with_recall_and_edits():
    def get_repetitions(edits, recall):
        return CgkEmbedding.for_recall(
            40, 40, edits, samples=3, recall=recall, seed=0
        ).repetitions

    assert get_repetitions(1, 0.99) < get_repetitions(8, 0.99) > get_repetitions(8, 0.5)


def test_finds_edited_items_at_target_recall_without_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("starweave.llm.decontamination.BLOCK_BYTES", 3000)
    rng = random.Random(0)
    items = [(n, generate_text(n, n)) for n in range(10, 64, 2)]
    rows = [(-n, generate_text(-n, 300)) for n in range(1, 30)]
    expected = set()
    for doc_id, (item_id, item) in enumerate(items * 15):
        leak = apply_random_edits(item, item_id // 5 + 3 * (doc_id % 5 == 0), rng)
        prefix, suffix = (
            generate_text(1000 * period + doc_id, doc_id % period * 9)
            for period in (2, 3)
        )
        text = f"{prefix} {leak} {suffix}"
        rows.append((doc_id, text))
        if (
            edits := edit_distance(words(item), words(text), anywhere=True)
        ) <= item_id // 5:
            expected.add((doc_id, item_id, edits))
    result = find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    actual = {(row.doc_id, *leak) for row in result for leak in row.leaks}
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 300


def test_flags_13_word_excerpts_but_not_10_word_excerpts(spark):
    items = {size: words(generate_text(size, size)) for size in (17, 40, 64, 150)}
    rows = make_edge_case_rows()
    expected_item_by_doc = {}
    for item_id, item in items.items():
        for start in range(len(item) - 12):
            for length in (13, 10):
                doc_id, excerpt = len(rows), " ".join(item[start : start + length])
                prefix, suffix = (
                    generate_text(doc_id + n, doc_id % n * 9, "de") for n in (3, 5)
                )
                rows.append((doc_id, f"{prefix} {excerpt} {suffix}"))
                expected_item_by_doc |= {doc_id: item_id} if length == 13 else {}
    benchmark = create_benchmark_df(
        spark, [(n, " ".join(item)) for n, item in items.items()]
    )
    result = find_leaks(
        create_documents_df(spark, rows), benchmark, MatchConfig(excerpt_words=16)
    ).collect()
    leaks = [(row, *leak) for row in result for leak in row.leaks]
    assert {
        (row.doc_id, item_id) for row, item_id, _ in leaks
    } <= expected_item_by_doc.items()
    assert len(leaks) >= 0.98 * len(expected_item_by_doc) > 200
    for row, item_id, edits in leaks:
        if item_id <= MatchConfig.max_words:
            assert edits == edit_distance(
                items[item_id], words(row.text), anywhere=True
            )


@pytest.mark.parametrize("edit_rate", [0.0, 0.2, 0.45])
def test_finds_verbatim_items_of_any_length(spark, edit_rate):
    items = [(n, generate_text(n, n, "ru")) for n in range(1, 21)]
    rows = [
        (n, f"{generate_text(n, n % 2 * 9)} {item} {generate_text(-n, n % 3 * 9)}")
        for n, item in items
    ]
    config = MatchConfig(edit_rate, min_words=1, max_words=16, excerpt_words=8)
    result = find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items), config
    ).collect()
    assert all((row.doc_id, 0) in row.leaks for row in result) and len(result) == len(
        rows
    )


def test_large_common_word_benchmark_drops_only_contaminated_documents(spark):
    rng = random.Random(1)
    vocab = [f"w{n}" for n in range(5000)]
    weights = [1 / n for n in range(1, 5001)]
    items = [
        (n, " ".join(rng.choices(vocab, weights, k=20 + n % 30))) for n in range(3000)
    ]
    clean = [(-n, " ".join(rng.choices(vocab, weights, k=400))) for n in range(1, 200)]
    contaminated = [
        (n, f"{clean[n][1]} {apply_random_edits(item, 2, rng)}")
        for n, item in items[:30]
    ]
    docs = create_documents_df(spark, clean + contaminated)
    benchmark = create_benchmark_df(spark, items)
    result = drop_contaminated(docs, benchmark, jobs.LEAK_MATCH_CONFIG)
    assert_same_rows(result.select("doc_id", "text").collect(), clean)


@pytest.mark.parametrize("excerpt_words", [0, 4, 33])
def test_rejects_invalid_excerpt_words(excerpt_words):
    with pytest.raises(ValueError):
        MatchConfig(excerpt_words=excerpt_words)


def test_handles_edge_case_items_and_documents(spark, either_path):
    item = generate_text(1, 20)
    long_item = generate_text(2, 300)
    chinese = "春眠不觉晓处处闻啼鸟"
    items = [(1, item), (1, item), (2, long_item), (None, chinese)]
    items += [(3, None), (4, "..."), (5, "Yes")]
    contaminated = [
        (1, f"{generate_text(3, 40_000)}\n({item.upper().replace(' ', ' , ')})"),
        (2, " ".join(long_item.split()[100:250])),
        (None, f"他说{chinese}。"),
    ]
    halves = [(5, " ".join(item.split()[:10])), (6, " ".join(item.split()[10:]))]
    clean = [(4, "Yes"), *halves, *make_edge_case_rows()]
    docs = create_documents_df(spark, contaminated * 2 + clean)
    benchmark = create_benchmark_df(spark, items)
    result = drop_contaminated(docs, benchmark)
    actual = result.collect()
    assert_same_rows((row[:2] for row in actual), clean)
    assert result.columns == docs.columns and all(map(has_its_extras, actual))


def test_empty_benchmark_yields_no_leaks(spark):
    actual = find_leaks(
        create_documents_df(spark, make_edge_case_rows()),
        create_benchmark_df(spark, []),
    ).collect()
    assert [row.leaks for row in actual] == [[]] * len(make_edge_case_rows())


@parametrize_runs(jobs.flag_benchmark_leaks, on=["sample"])
def test_job_flags_documents_containing_benchmark_items(run):
    items = pq.read_table(f"{run.site}/benchmark.parquet")["text"].to_pylist()
    texts = {
        doc_id: text.lower() for doc_id, text in read_sample_texts(run.site).items()
    }
    verbatim_ids = {
        x for x, text in texts.items() if any(item.lower() in text for item in items)
    }
    flagged_ids = {row.doc_id for row in run.rows if row.contaminated}
    assert len(run.rows) == len(texts) and verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids) <= 1.1 * len(verbatim_ids)
