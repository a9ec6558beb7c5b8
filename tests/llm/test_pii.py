"""Test the CRF against brute-force enumeration, the tagger on held-out rows, and the PII patterns.

All names, numbers and addresses in this file are synthetic test data.
"""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starweave.llm.crf import SequenceBatch, LinearChainCRF
from starweave.llm.jobs import build_pii_report
from starweave.llm.pii import find_pii, train_tagger
from starweave.llm.pii_patterns import find_pattern_spans
from tests.llm.corpora import (
    create_documents_df,
    has_its_extras,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
)

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def example(seed):
    rng = random.Random(seed)
    first, last = (
        generate_text(seed, 2, "de").replace(".", "").replace("ß", "s").title().split()
    )
    kind, cue, value = rng.choice(
        [
            ("name", "Dr. ", f"{first} {last}"),
            ("phone", "", f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"),
            (
                None,
                "",
                f"{first} {last} version {rng.randint(1, 999)}.{rng.randint(0, 9)}",
            ),
        ]
    )
    prefix = f"{generate_text(seed, seed % 9)} {cue}"
    spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    return f"{prefix}{value} {generate_text(-seed, seed % 7)}", spans


@pytest.fixture(scope="module")
def labelled(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("no spans", None),
        ("bad spans", [None, ("name", None, 3)]),
    ]
    return spark.createDataFrame(
        [*map(example, range(500)), *edge_cases], LABELLED_SCHEMA
    )


def test_viterbi_and_expectations_match_brute_force():
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    lengths = np.array([2, 5, 1, 5, 3])
    batch = SequenceBatch(rng.integers(6, size=(2, lengths.sum())), lengths)

    best_states = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for scores in np.split(crf.scores(batch.features), np.cumsum(lengths)[:-1]):
        paths = np.array([*product(range(3), repeat=len(scores))])
        prev_states = np.pad(paths, ((0, 0), (1, 0)))[:, :-1]
        path_scores = (
            scores[np.arange(len(scores)), paths] + crf.transitions[prev_states, paths]
        ).sum(1)
        probs = np.exp(path_scores) / np.exp(path_scores).sum()
        best_states += paths[path_scores.argmax()].tolist()
        marginals += [np.bincount(states, probs) for states in paths.T]
        np.add.at(transition_counts, (prev_states, paths), probs[:, None])
    assert crf.viterbi(batch).tolist() == best_states
    for actual, expected in zip(
        crf.expectations(batch), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def reference_viterbi(crf, scores):
    trellis = [scores[0] + crf.transitions[0]]
    for row in scores[1:]:
        trellis.append(row + (trellis[-1][:, None] + crf.transitions).max(axis=0))
    path = [trellis.pop().argmax()]
    while trellis:
        path.append((trellis.pop() + crf.transitions[:, path[-1]]).argmax())
    return path[::-1]


@pytest.mark.parametrize("n_states", [1, 2, 5])
@pytest.mark.parametrize("offset", [0, 3e6], ids=["ties", "rounding"])
def test_viterbi_matches_reference_when_state_0_dominates(n_states, offset):
    for seed in range(40):
        rng = np.random.default_rng(seed)
        emissions = rng.integers(-3, 4, (30, n_states)) + offset
        emissions[:, 0] += seed % 5
        transitions = rng.integers(-4, 5, (n_states, n_states))
        crf = LinearChainCRF(
            emissions.astype(np.float32), transitions.astype(np.float32)
        )
        lengths = rng.integers(1, 20, 30)
        batch = SequenceBatch(rng.integers(30, size=(3, lengths.sum())), lengths)
        sequences = np.split(crf.scores(batch.features), np.cumsum(lengths)[:-1])
        expected = [
            state for scores in sequences for state in reference_viterbi(crf, scores)
        ]
        assert crf.viterbi(batch).tolist() == expected


def test_viterbi_skips_lines_without_candidate_spans(labelled, monkeypatch):
    tagger = train_tagger(labelled)
    by_time = SequenceBatch.by_time
    decoded_lengths = []
    monkeypatch.setattr(
        SequenceBatch,
        "by_time",
        lambda x: decoded_lengths.extend(x.sizes) or by_time(x),
    )
    texts = [
        "",
        " \n",
        "ask Dr. Ada Eins",
        *(generate_text(seed, 30) for seed in range(200)),
    ]
    assert [*tagger.tag(texts)] == [(2, "name", 8, 16)]
    assert 1 <= len(decoded_lengths) < 20
    assert [*tagger.tag(texts[:2])] == [*tagger.tag(texts[3:])] == []


def test_tagger_finds_held_out_spans_with_high_precision_and_recall(spark, labelled):
    cases = {seed: example(seed) for seed in range(1000, 1200)}
    long_text = generate_text(1, 20_000)
    cases[1] = f"😀\n{long_text} Dr. Ada Eins", [
        ("name", len(long_text) + 7, len(long_text) + 15)
    ]
    rows = [(seed, text) for seed, (text, _) in cases.items()] + make_edge_case_rows()
    result = find_pii(
        create_documents_df(spark, rows), train_tagger(labelled)
    ).collect()
    assert len(result) == len(rows) and all(map(has_its_extras, result))
    actual = {
        (row.doc_id, x.kind, x.start, x.end)
        for row in result
        for x in row.personal_data
    }
    expected = {(seed, *span) for seed, (_, spans) in cases.items() for span in spans}
    assert (
        len(actual & expected) >= 0.98 * len(actual | expected)
        and (1, *cases[1][1][0]) in actual
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a@b.c_d@e.f x@y", [("email", 0, 5), ("email", 5, 11)]),
        ("é 1.2.3.0255 1.2.3.256.7.8", [("ip", 2, 12)]),
        (
            "4111 1111-1111 1111, 4111111111111112, 4111111111111111 0000",
            [("card", 0, 19)],
        ),
        ("x\n+1 (555) 010-99 and +1234567, +1234567890123456", [("phone", 2, 17)]),
        ("9" * 50_000 + ".1.1.1 " + "a" * 200_000, []),
    ],
    ids=["email", "ip", "card", "phone", "long runs"],
)
def test_pattern_matches_must_pass_validation(text, expected):
    assert [*find_pattern_spans(text)] == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(["a", "1", ".", "@", "_", " ", "\n", "1.1", "a@a.a"])).map(
        "".join
    )
)
def test_linear_time_patterns_match_reference_regexes(text):
    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ips = re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
    expected = [("email", *match.span()) for match in emails]
    expected += [
        ("ip", *match.span())
        for match in ips
        if max(map(int, match[0].split("."))) < 256
    ]
    assert_same_rows(
        (span for span in find_pattern_spans(text) if span[0] != "card"), expected
    )


def test_report_hashes_pattern_spans_and_lists_all_spans(spark, labelled):
    docs = create_documents_df(
        spark, [(1, "10.0.0.1 or (212) 555-0100 or a@example.com"), (2, None)]
    )
    pattern_spans = "email:30:43,ip:0:8"
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (pattern_spans, "")
    ]
    for examples, spans in (
        (labelled, f"{pattern_spans},phone:12:26"),
        (labelled.limit(0), pattern_spans),
    ):
        report = build_pii_report(docs, examples).drop("n_tagged").collect()
        assert_same_rows(
            report,
            [(1, 1, 1, 0, 0, digests[0], spans), (2, 0, 0, 0, 0, digests[1], "")],
        )
