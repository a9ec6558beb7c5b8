"""Test the BWT against a naive suffix sort, and substring dedup against sliding-window counts."""

import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starweave.llm import jobs
from starweave.llm.bwt import BwtBuilder
from starweave.llm.suffix_dedup import PartitionConfig, remove_repeated_bytes
from tests.llm.corpora import (
    create_documents_df,
    has_its_extras,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
    read_sample_texts,
)
from tests.runs import parametrize_runs


def reference_suffix_dedup(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(t[pos : pos + window_size])
        for t in texts
        for pos in range(len(t) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - window_size + 1):
            if counts[hash(text[pos : pos + window_size])] > 1:
                duplicate_mask[pos : pos + window_size] = b"x" * window_size
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, kept_bytes, tuple(
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=9), min_size=1)
)
def test_bwt_matches_naive_suffix_sort(strings):
    strings = sorted(map(bytes, strings), key=len, reverse=True)
    padded = np.array(
        [[*string.ljust(len(strings[0]))] for string in strings], np.uint8
    )
    bwt = BwtBuilder.begin(padded, np.array([*map(len, strings)]))
    for column in (20, 6, 3, 0):
        bwt = BwtBuilder.from_bytes(bwt.to_bytes())
        bwt.advance(column)

    suffixes = sorted(
        (x[pos:], n, pos) for n, x in enumerate(strings) for pos in range(len(x) + 1)
    )
    lcp = [
        0,
        *(len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])),
    ]
    assert bwt.common.tolist() == lcp
    repeats = bwt.longest_repeats()
    for rank, (suffix, n, pos) in enumerate(suffixes):
        assert (
            bwt.symbols[rank] == strings[n][pos - 1] if pos else bwt.fronts[n] == rank
        )
        assert not suffix or repeats[n, pos] == max(lcp[rank : rank + 2])


@pytest.mark.parametrize(
    "size, layout, either_path",
    [
        (200, PartitionConfig(), "small"),
        (
            30,
            PartitionConfig(2000, crowd=3, symbol_bytes=4, columns_per_pass=150),
            "large",
        ),
    ],
    indirect=["either_path"],
)
def test_removes_exactly_the_bytes_in_repeated_windows(
    spark, either_path, size, layout
):
    shared = generate_text(1, 60, "de")
    exact = generate_text(2, 99)[:size]
    short = generate_text(3, 99)[: size - 1]
    rows = [
        (n, generate_text(n, n) + shared + generate_text(-n, 40)) for n in range(10, 40)
    ]
    rows += [(1, f"<{exact}>"), (2, f"[{exact}]"), (3, f"<{short}>"), (4, f"[{short}]")]
    rows += [
        (5, "a" * size),
        (6, "b" * (size + 1)),
        (7, "xyz" * 30_000),
        (8, generate_text(8, 90_000)),
    ]
    rows += [(9, generate_text(8, 90_000)[400_000:530_000])]
    rows += [(100 + n, f"{n}{'-=' * (size // 2 + n)}{n}") for n in range(9)]
    rows += [
        (50, f"é{short}"),
        (51, f"©{short}"),
        (52, exact[:9]),
        (53, exact[9:]),
        *make_edge_case_rows(),
    ]
    result = remove_repeated_bytes(
        create_documents_df(spark, rows), size, layout
    ).collect()
    actual = (
        (row.doc_id, bytes(row.kept), tuple(map(tuple, row.removed))) for row in result
    )
    assert_same_rows(actual, reference_suffix_dedup(rows, size))
    assert all(map(has_its_extras, result))


@parametrize_runs(jobs.dedup_substrings, on=["sample"])
def test_job_reports_removed_bytes_per_document(run):
    texts, expected = read_sample_texts(run.site), []
    for doc_id, kept_bytes, spans in reference_suffix_dedup([*texts.items()], 200):
        n_bytes = len(texts[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), digest)
        )
    assert_same_rows(run.rows, expected)
