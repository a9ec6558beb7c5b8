"""Test line deduplication against brute-force pairwise edit distances."""

import random

import pytest

from starweave.llm.line_dedup import drop_repeated_lines
from tests.llm.corpora import (
    create_documents_df,
    edit_distance,
    has_its_extras,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
)


def apply_random_edit(line, rng):
    pos = rng.randrange(len(line) + 1)
    return (
        line[:pos] + rng.choice(["", "a", "é", "😀"]) + line[pos + rng.randrange(2) :]
    )


def reference_line_dedup(rows, max_edits, min_length):
    seen = set()
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            stripped = line.strip(" \t\r")
            eligible = (x for x in seen if min(len(x), len(stripped)) >= min_length)
            candidates = (
                x for x in eligible if abs(len(x) - len(stripped)) <= max_edits
            )
            if stripped not in seen and all(
                edit_distance(stripped, x) > max_edits for x in candidates
            ):
                retained_lines.append(line)
            seen |= {stripped} if stripped else set()
        yield doc_id, "\n".join(retained_lines)


@pytest.mark.parametrize(
    "max_edits, min_length, either_path",
    [(1, 1, "large"), (1, 10, "small"), (0, 10, "small")],
    indirect=["either_path"],
)
def test_drops_lines_within_max_edits_of_earlier_line(
    spark, either_path, max_edits, min_length
):
    rng = random.Random(min_length)
    lines = [
        "",
        "a",
        "ab",
        "a" * 12,
        "abababababab",
        *(generate_text(n, n) for n in range(1, 7)),
    ]
    for _ in range(200):
        lines.append(apply_random_edit(rng.choice(lines), rng))
    rows = [
        (n, rng.choice(["\n", "\r\n"]).join(rng.choices(lines, k=6))) for n in range(50)
    ]
    result = drop_repeated_lines(
        create_documents_df(spark, rows), max_edits, min_length
    )
    expected = reference_line_dedup(rows, max_edits, min_length)
    assert_same_rows(result.select("doc_id", "text").collect(), expected)


def test_drops_short_lines_only_on_exact_match_and_keeps_blank_lines(spark):
    rows = [(1, "Top.\n\nx\n123456789\nabcdefghij\nx")]
    rows += [(2, " Top.\r\n\n \nTip.\n1234567890\nabcdefghi")]
    result = drop_repeated_lines(
        create_documents_df(spark, rows), report_as="gone"
    ).orderBy("doc_id")
    assert [tuple(row) for row in result.select("text", "gone").collect()] == [
        ("Top.\n\nx\n123456789\nabcdefghij", [5]),
        ("\n \nTip.\n1234567890\nabcdefghi", [0]),
    ]


def test_matches_one_edit_at_any_position_but_not_two_edits(spark):
    rows, expected = [], []
    for pos in range(42):
        for edit_idx, (inserted, n_deleted) in enumerate(
            [("#", 0), ("#", 1), ("", 1), ("##", 0)]
        ):
            line = generate_text(10 * pos + edit_idx, 12).replace(" ", "_")[
                : 41 + edit_idx % 2
            ]
            rows.append(
                (len(rows), f"{line}\n{line[:pos]}{inserted}{line[pos + n_deleted :]}")
            )
            expected.append((rows[-1][0], rows[-1][1] if inserted == "##" else line))
    result = drop_repeated_lines(create_documents_df(spark, rows))
    assert_same_rows(result.select("doc_id", "text").collect(), expected)


def test_handles_edge_cases_and_long_lines_without_python_udfs(spark, written):
    long_line = generate_text(1, 30_000)
    rows = [
        (1, long_line),
        (2, f"{long_line[:70_000]}#{long_line[70_000:]}\nshort"),
        *make_edge_case_rows(),
    ]
    docs = create_documents_df(spark, rows)
    result = drop_repeated_lines(docs)
    actual = result.collect()
    assert_same_rows(
        (row[:2] for row in actual),
        [(1, long_line), (2, "short"), *make_edge_case_rows()],
    )
    assert result.columns == docs.columns and all(map(has_its_extras, actual))
    assert written and not any(
        "Python" in table.plan or "Arrow" in table.plan for table in written
    )


def test_rejects_max_edits_above_one(spark):
    with pytest.raises(ValueError):
        drop_repeated_lines(create_documents_df(spark, []), max_edits=2)
