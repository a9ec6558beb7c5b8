"""Test that sequence packing round-trips tokens exactly and respects all limits."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starweave.llm import jobs
from starweave.llm.corpus import get_tokenizer_path
from starweave.llm.packing import (
    Encoding,
    SequenceLimits,
    pack,
    place,
    assemble_sequences,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
    read_sample_texts,
)
from tests.runs import parametrize_runs


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoding():
    return jobs.load_standard_encoding()


def tiled(pieces):
    """Assert that ``(start, length)`` pairs have no gaps or overlaps; return their total length."""
    end = 0
    for start, length in sorted(pieces):
        assert start == end and length > 0
        end += length
    return end


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 30)), min_size=1),
    st.builds(SequenceLimits, *[st.integers(1, 20)] * 3, st.none() | st.integers(1, 5)),
)
def test_places_every_token_once_within_limits(examples, limits):
    prompt_lens, answer_lens = np.array(examples).T
    segments = np.array([*place(prompt_lens + answer_lens, prompt_lens, limits)])
    for n, (prompt_len, answer_len) in enumerate(examples):
        group = segments[segments[:, 0] == n]
        assert (
            tiled(group[:, [1, 2]].tolist()) == prompt_len + answer_len
            and group[:, 3].sum() == answer_len
        )
        fits = (
            prompt_len + answer_len <= limits.tokens
            and answer_len <= limits.loss_tokens
        )
        assert len(group) == 1 or limits.min_cut or not fits
    for group in (segments[segments[:, 4] == n] for n in range(segments[-1, 4] + 1)):
        assert 0 < tiled(group[:, [5, 2]].tolist()) <= limits.tokens
        assert len(group) <= limits.segments and group[:, 3].sum() <= limits.loss_tokens


def test_dot_product_heuristic_pairs_long_prompts_with_long_answers():
    lengths = np.array([50, 50, 50, 50])
    prompt_lens = np.array([45, 45, 5, 5])
    segments = place(
        lengths, prompt_lens, SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    )
    assert [(segment[0], segment[4]) for segment in segments] == [
        (2, 0),
        (0, 0),
        (3, 1),
        (1, 1),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text()
        | st.text(" \t\n\x0b\x1c\x85\xa0́'sΣİe1.")
        | st.just("a<|endoftext|>b")
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(encoding, ids_of, texts):
    actual = [ids.tolist() for ids in encoding.ids(pa.array([*texts, ""]))]
    assert actual == [*map(ids_of, texts), []]


def test_instruction_data_round_trips_through_packing(spark):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    encode = Tokenizer.from_file(tokenizer_path).encode
    # Synthetic questions and answers.
    rows = [
        (n, generate_text(n, n % 7 * 3), generate_text(-n, n % 5 * 2) or None)
        for n in range(60)
    ]
    examples = spark.createDataFrame(rows, "doc_id long, question string, text string")
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    segments = pack(
        examples,
        Encoding(tokenizer_path, end_id=50256),
        limits,
        prompt=F.col("question"),
    )

    actual = []
    for row in assemble_sequences(segments, limits, pad_id=7).collect():
        ids = np.frombuffer(row.input_ids, "<u4").tolist()
        assert len(ids) == (row.n_tokens if row.n_tokens.bit_count() == 1 else 128)
        assert set(ids[row.n_tokens :]) <= {7}
        assert len(row.segments) <= 4 and sum(x.loss_tokens for x in row.segments) <= 48
        actual += [
            (x.doc_id, x.loss_tokens, *ids[x.offset :][: x.length])
            for x in row.segments
        ]
    answers = [[*encode(text or "").ids, 50256] for _, _, text in rows]
    assert_same_rows(
        actual,
        (
            (n, len(answers[n]), *encode(question).ids, *answers[n])
            for n, question, _ in rows
        ),
    )


def test_packs_edge_case_rows_independently_of_partitioning(
    spark, encoding, ids_of, monkeypatch
):
    monkeypatch.setattr("starweave.llm.packing.POOL_EXAMPLES", 4)
    rows = [(1, generate_text(1, 30_000)), *make_edge_case_rows()]
    docs = create_documents_df(spark, rows)
    segments = pack(docs, encoding).collect()
    assert_same_rows(segments, pack(docs.repartition(5), encoding).collect())
    tokens = (
        (segment.doc_id, segment.start + n, token)
        for segment in segments
        for n, token in enumerate(np.frombuffer(segment.ids, "<u4").tolist())
    )
    assert_same_rows(
        tokens,
        ((x, *token) for x, text in rows for token in enumerate([*ids_of(text), 2])),
    )
    assert len({(segment.sequence_id, segment.offset) for segment in segments}) == len(
        segments
    )


def test_heavily_duplicated_rows_do_not_skew_pool_sizes(
    spark, either_path, encoding, monkeypatch
):
    monkeypatch.setattr("starweave.llm.packing.POOL_EXAMPLES", 100)
    rows = [(7, "again"), (None, None)] * 400 + [
        (n, generate_text(n, 3)) for n in range(10, 409)
    ]
    segments = pack(create_documents_df(spark, rows), encoding).collect()
    assert_same_rows((segment[:1] for segment in segments), (row[:1] for row in rows))
    pool_sizes = np.bincount([segment.sequence_id % 12 for segment in segments])
    assert pool_sizes.max() < 150


@parametrize_runs(jobs.pack_documents, on=["sample"])
def test_job_packs_all_documents_with_little_padding(run, ids_of):
    ids = {
        doc_id: [*ids_of(text), 2]
        for doc_id, text in read_sample_texts(run.site).items()
    }
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in run.rows:
        token_ids = np.array(ids[row.doc_id], "<u4")
        assert row.doc_tokens == len(token_ids)
        assert row.ids_crc32 == zlib.crc32(token_ids[row.start :][: row.length])
        by_document[row.doc_id].append((row.start, row.length))
        by_sequence[row.sequence_id].append((row.offset, row.length))
    assert all(
        tiled(by_document[doc_id]) == len(token_ids)
        for doc_id, token_ids in ids.items()
    )
    sequence_lengths = [*map(tiled, by_sequence.values())]
    assert max(sequence_lengths) == 4096 and np.mean(sequence_lengths) > 0.99 * 4096
