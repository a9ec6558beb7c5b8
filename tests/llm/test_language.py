"""Test the lattice against brute-force segmentation, and the model's held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starweave.llm import jobs
from starweave.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from starweave.llm.lattice import Lattice, Vocabulary
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    has_its_extras,
    generate_text,
    assert_same_rows,
)
from tests.runs import parametrize_runs


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, generate_text(n, 80, lang)) for lang in SYLLABLES for n in range(10)]
    rows += [(None, generate_text(0, 500, "ru")), ("xx", None), ("yy", " ")]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    return train_language_model(labelled, jobs.load_standard_vocabulary())


def test_lattice_sums_over_all_segmentations():
    vocabulary = Vocabulary([" a", " ab", "ab", "ba", "aba", "é", "bé", "abab"])
    words = ["ababab", "", "béa", "zab"]
    weights = np.log(np.random.default_rng(0).random(len(vocabulary.pieces)))
    lattice = Lattice(pa.array(words), vocabulary)
    log_likelihoods = lattice.log_likelihoods(weights[lattice.pieces])
    posteriors = lattice.posteriors(weights[lattice.pieces])
    for word_idx, word in enumerate(words):
        paths = [*enumerate_segmentations(f" {word}".encode(), vocabulary.pieces)]
        probs = np.exp([weights[path].sum() for path in paths])
        assert log_likelihoods[word_idx] == pytest.approx(np.log(probs.sum()))
        expected_counts = (
            probs
            @ [np.bincount(path, minlength=len(weights)) for path in paths]
            / probs.sum()
        )
        actual_counts = np.bincount(
            lattice.pieces, posteriors * (lattice.words == word_idx), len(weights)
        )
        assert actual_counts == pytest.approx(expected_counts)


def test_identifies_language_of_unseen_and_edge_case_texts(spark, model):
    cases = [(generate_text(99, 12, lang).upper(), lang) for lang in SYLLABLES]
    cases += [
        (generate_text(98, 40_000, "de"), "de"),
        (generate_text(97, 40_000, "ru").replace(" ", ""), "ru"),
    ]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 34 😀")]
    rows = [(n or None, text) for n, (text, _) in enumerate(cases)] * 2
    docs = create_documents_df(spark, rows).withColumn("score", F.lit("replaced"))
    actual = identify_languages(docs, model).collect()
    assert model.languages == ["de", "en", "ru"] and all(map(has_its_extras, actual))
    assert_same_rows(((row.text, row.lang_pred) for row in actual), cases * 2)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.99 < row.score <= 1
        for row in actual
    )


def test_filter_keeps_only_requested_languages(spark, model):
    docs = create_documents_df(
        spark,
        [
            (1, generate_text(50, 9)),
            (2, generate_text(50, 9, "de")),
            (3, None),
            (4, "42"),
        ],
    )
    assert sorted(row.doc_id for row in filter_by_language(docs, model).collect()) == [
        1,
        2,
    ]
    german_docs = filter_by_language(docs, model, wanted=["de"])
    assert german_docs.columns == docs.columns and [
        row.doc_id for row in german_docs.collect()
    ] == [2]


def test_model_without_labels_predicts_und_and_keeps_documents_with_words(spark):
    docs = create_documents_df(spark, [(1, "some words"), (2, "42")]).withColumn(
        "lang", F.lit(None)
    )
    empty_model = train_language_model(docs, Vocabulary([]))
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert [row.doc_id for row in filter_by_language(docs, empty_model).collect()] == [
        1
    ]


@parametrize_runs(jobs.predict_languages, on=["sample"])
def test_held_out_accuracy(run):
    table = pq.read_table(f"{run.site}/documents.parquet").to_pydict()
    labels = dict(zip(table["doc_id"], table["lang"]))
    assert_same_rows(
        (row[:2] for row in run.rows),
        ((x, zlib.crc32(b"%d" % x) % 3 == 1) for x in labels),
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in run.rows if row.held_out]
        )
        > 0.97
    )
