"""Test passage deduplication against hand-written cases and a sequential reference."""

import pytest
from pyspark.sql import functions as F

from starweave.llm import jobs
from starweave.llm.spans import merge_spans
from starweave.llm.unit_dedup import (
    UnitConfig,
    normalise,
    remove_repeated_units,
    repeated_units,
)
from tests.llm.corpora import (
    create_documents_df,
    has_its_extras,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
    read_sample_texts,
)
from tests.runs import parametrize_runs

PASSAGE = "One fish swims up the cold stream. Two birds sing. Three cats sleep on a warm roof. "


def test_removes_later_occurrences_and_records_offsets(spark, either_path):
    long_text = generate_text(1, 30_000)
    upper_passage = PASSAGE.upper().replace(" ", "  ")
    rows = [
        (1, f"This is where the passage first appears. {PASSAGE}End."),
        (2, f"😀 Here it is pasted into another line. {upper_passage}Other end."),
        (3, "One fish swims up the cold stream. That alone is too short."),
        (4, f"{long_text}\nbetween\n{long_text}"),
    ]
    units = UnitConfig(min_run=60)
    result = remove_repeated_units(
        create_documents_df(spark, rows + make_edge_case_rows()), units
    ).collect()
    expected = [
        (*rows[0], ()),
        (
            2,
            "😀 Here it is pasted into another line. Other end.",
            ((39, len(rows[1][1]) - 10),),
        ),
        (*rows[2], ()),
        (4, f"{long_text}\nbetween\n", ((len(long_text) + 9, 2 * len(long_text) + 9),)),
        *((*row, ()) for row in make_edge_case_rows()),
    ]
    assert_same_rows(
        ((row.doc_id, row.text, tuple(map(tuple, row.removed))) for row in result),
        expected,
    )
    assert all(map(has_its_extras, result))


@pytest.mark.parametrize(
    "units, end", [(UnitConfig(), "\n"), (UnitConfig("paragraph"), "\n\n")]
)
def test_removes_duplicate_units_of_any_length_but_keeps_short_sentences(
    spark, units, end
):
    footer = "Sign up today to get our news in your mail each week."
    first_text = end.join(["Top.", "", "x", footer])
    rows = [(0, first_text), (1, f"Top.{end}{end}x")]
    expected = [(0, first_text), (1, "")]
    for n in range(2, 30):
        body = f"{generate_text(n, 12).replace('.', '')}. Yes.{end}"
        rows.append((n, f"{footer}{end}{body}TOP.{end}{n}"))
        expected.append((n, f"{body}{n}"))
    result = remove_repeated_units(create_documents_df(spark, rows), units)
    assert_same_rows(result.select("doc_id", "text").collect(), expected)


def test_default_config_removes_complete_sentences_of_inline_duplicate(spark):
    opening, closing = (generate_text(seed, 22).replace(".", "") for seed in (1, 2))
    passage = f"{opening}. One fish swims up the cold stream. {closing}"
    assert len(passage.split()) == 51
    rows = [(1, f"First {passage} here."), (2, f"Then {passage} again.")]
    result = remove_repeated_units(create_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        result.collect(), [rows[0], (2, f"Then {opening}. {closing} again.")]
    )


def test_keeps_top_ranked_paragraph(spark):
    rows = [(1, "a\nb\n\nc"), (2, "d\n\nA b\n\nc"), (3, "a\n\nb")]
    duplicates_df = repeated_units(
        create_documents_df(spark, rows),
        UnitConfig("paragraph", None),
        -F.col("doc_id"),
    )
    actual = duplicates_df.select(
        "doc.doc_id", "start", "end", "first_doc_id", "first_start"
    ).collect()
    assert_same_rows(actual, [(1, 0, 5, 2, 3), (1, 5, 6, 2, 8)])


@parametrize_runs(jobs.dedup_passages, on=["sample"])
def test_job_matches_sequential_reference(run):
    units = UnitConfig()
    seen = set()
    texts = read_sample_texts(run.site)
    assert sorted(row.doc_id for row in run.rows) == sorted(texts)
    for row in sorted(run.rows):
        text, duplicate_spans = texts[row.doc_id], []
        for start, end in units.spans(text):
            if unit := normalise(text[start:end]):
                duplicate_spans += [(start, end)] * (unit in seen)
                seen.add(unit)
        assert [*map(tuple, row.removed)] == units.long_runs(
            text, merge_spans(duplicate_spans)
        )
        removed_positions = {
            pos for start, end in row.removed for pos in range(start, end)
        }
        assert row.text == "".join(
            char for pos, char in enumerate(text) if pos not in removed_positions
        )
        assert row.n_removed == len(removed_positions)
    assert any(row.n_spans for row in run.rows)
