"""Language identification using unigram models over a fixed subword vocabulary.

Each language has its own probabilities for the same pieces. The likelihood of a text is
marginalized over all segmentations, so no language is scored on another's tokenization. Pieces
never cross whitespace, so the likelihood factorizes over words and training only needs the
distinct words of the corpus and their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.batches import (
    apply_text_udf,
    release_memory,
    broadcast_with_code,
    iter_slices,
)
from starweave.llm.corpus import store, unique_column_name
from starweave.llm.lattice import Lattice, Vocabulary
from starweave.llm.words import WordCache, split_words
from starweave.sources.scratch import drop_materialized

UNDETERMINED = "und"
# Caps the size of the model, which is collected and broadcast: one value per language and piece.
MAX_LANGUAGES = 500

_COUNT_SLICE_BYTES = 8 << 20
# Slice sizes in bytes for texts and words, divided by the number of languages when scoring.
_SCORE_SLICE_BYTES = 12 << 20
_LATTICE_BYTES = 1 << 18
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models; ``log_probabilities`` has shape (pieces, languages)."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    _memo: WordCache = field(default_factory=WordCache, init=False, repr=False)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language."""
        words = split_words(texts)
        scores = self._memo.values(self._word_scores, words.distinct).flatten()
        scores = scores.to_numpy().reshape(len(words.distinct), -1)
        sums = [
            np.add.reduceat(column.take(words.codes), words.bounds[:-1])
            for column in scores.T
        ]
        return np.column_stack(sums)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language (``lang_pred``) and its posterior (``score``)."""
        best = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = self.log_likelihoods(texts) + self.log_priors
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))[has_letter]
            best[has_letter], scores[has_letter] = odds.argmax(axis=1), 1 / odds.sum(
                axis=1
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def expected_counts(self, words: pa.RecordBatch) -> np.ndarray:
        """Return flattened (piece, language) expected counts for rows of ``language, word, n``."""
        lattice = Lattice(words["word"], self.vocabulary)
        indices = (
            lattice.pieces * len(self.languages)
            + words["language"].to_numpy()[lattice.words]
        )
        posteriors = lattice.posteriors(self.log_probabilities.take(indices))
        edge_counts = posteriors * words["n"].to_numpy()[lattice.words]
        return np.bincount(indices, edge_counts, self.log_probabilities.size)

    def _word_scores(self, words: pa.Array) -> pa.Array:
        words, scores = pc.utf8_lower(words), np.empty(
            (len(words), len(self.languages))
        )
        for chunk in iter_slices(words, _LATTICE_BYTES // len(self.languages)):
            lattice = Lattice(words[chunk], self.vocabulary)
            scores[chunk] = lattice.log_likelihoods(
                self.log_probabilities[lattice.pieces]
            )
        scores[pc.binary_length(words).to_numpy() == 0] = 0
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(self.languages))


def train_language_model(
    labelled_docs: DataFrame, vocabulary: Vocabulary, iterations: int = 3
) -> LanguageModel:
    """Fit piece probabilities to the ``text`` of each ``lang`` by expectation-maximization (EM).

    Rows with a null ``lang`` or no words are ignored, and duplicate rows are counted each time. A
    language's prior is its fraction of the total word count.
    """
    docs = labelled_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    word_counts = docs.mapInArrow(_count_words, "lang string, word string, n long")
    word_counts = store(word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    totals = dict(
        word_counts.groupBy("lang").sum("n").orderBy("lang").head(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    n_pieces = len(vocabulary.pieces)
    uniform = np.full((n_pieces, len(totals)), -np.log(n_pieces))
    model = LanguageModel(
        vocabulary,
        [*totals],
        _to_log_probabilities(np.array([*totals.values()])),
        uniform,
    )
    for _ in range(iterations if totals else 0):
        language_index = F.array_position(F.lit(model.languages), F.col("lang")) - 1
        words = word_counts.select(language_index.alias("language"), "word", "n")
        piece_counts = _compute_expected_counts(words, model).reshape(uniform.shape)
        model = replace(
            model, log_probabilities=_to_log_probabilities(piece_counts + _SMOOTHING)
        )
    drop_materialized(word_counts)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on each row's text.

    Null texts and texts with no letters get ``und`` with a score of zero, as do all texts if the
    model has no languages. Ties go to the language whose name sorts first.
    """
    return docs.withColumn("lang_pred", _predict_language(docs, model)).withColumns(
        {name: F.col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.8,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as a ``wanted`` language (default: any) with at least ``min_score``.

    A model with no languages cannot classify, so it only drops texts that have no letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    pred_col = unique_column_name(docs, "prediction")
    is_allowed = F.col(pred_col)["lang_pred"].isin(
        model.languages if wanted is None else wanted
    )
    predictions = docs.withColumn(pred_col, _predict_language(docs, model))
    return predictions.filter(
        is_allowed & (F.col(pred_col)["score"] >= min_score)
    ).drop(pred_col)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    return apply_text_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        slice_bytes=_SCORE_SLICE_BYTES // max(len(model.languages), 4),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = pa.concat_arrays(
                pc.ascii_split_whitespace(texts[chunk]).flatten().value_counts()
                for chunk in iter_slices(texts, _COUNT_SLICE_BYTES)
            )
            words = pa.table(
                {"word": pc.utf8_lower(counts.field(0)), "n": counts.field(1)}
            )
            words = words.group_by("word", use_threads=False).aggregate([("n", "sum")])
            columns = {
                "lang": pa.repeat(lang, len(words)),
                "word": words[0],
                "n": words[1],
            }
            yield from pa.table(columns).filter(pc.not_equal(words[0], "")).to_batches()
        release_memory()


def _compute_expected_counts(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute expected piece counts per language (E-step), pre-aggregating in each partition."""
    broadcast_model = broadcast_with_code(words.sparkSession, model)
    n_cells = model.log_probabilities.size

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells)
        for batch in batches:
            for chunk in iter_slices(batch["word"], _LATTICE_BYTES):
                counts += broadcast_model.value.expected_counts(batch[chunk])
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    sums = (
        words.mapInArrow(sum_partition, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    broadcast_model.destroy()
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), n_cells)


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=0))
