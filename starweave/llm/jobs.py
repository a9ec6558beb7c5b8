"""Corpus jobs that each run one operator on a data directory and report per-document results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm import pii_patterns, secret_scan
from starweave.llm.corpus import read_benchmark, read_documents, get_tokenizer_path
from starweave.llm.decontamination import MatchConfig, find_leaks
from starweave.llm.exact_dedup import group_exact_duplicates
from starweave.llm.language import identify_languages, train_language_model
from starweave.llm.lattice import Vocabulary
from starweave.llm.line_dedup import drop_repeated_lines
from starweave.llm.packing import Encoding, SequenceLimits, pack
from starweave.llm.pii import find_pii, train_tagger
from starweave.llm.simhash import group_near_duplicates
from starweave.llm.spans import format_spans
from starweave.llm.suffix_dedup import remove_repeated_bytes
from starweave.llm.unit_dedup import remove_repeated_units

# In plain documents every token contributes to the loss, and splitting only loses some context.
DOCUMENT_LIMITS = SequenceLimits(
    tokens=4096, segments=256, loss_tokens=4096, min_cut=16
)
# Thirteen consecutive words of a benchmark item indicate a leak, even if the rest is truncated.
LEAK_MATCH_CONFIG = MatchConfig(excerpt_words=16)


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the public SentencePiece vocabulary used by the language models."""
    return Vocabulary.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )


def load_standard_encoding(tokenizer_dir: str | None = None) -> Encoding:
    """Load the public tokenizer used for sequence packing; ID 2 is the end-of-document token."""
    return Encoding(
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2, by_word=True
    )


def build_pii_report(docs: DataFrame, labelled_docs: DataFrame) -> DataFrame:
    """Count and list the PII in each document, using a tagger trained on ``labelled_docs``.

    The counts and ``base_sha256`` cover pattern matches only, so they are comparable across
    models. ``spans`` lists all detections, and ``n_tagged`` counts those found by the model.
    """
    annotated_docs = find_pii(docs, train_tagger(labelled_docs))
    spans = F.col("personal_data")
    pattern_spans = F.filter(spans, lambda span: span["found_by"] != "model")
    n_tagged = F.size(F.filter(spans, lambda span: span["found_by"] != "pattern")).cast(
        "long"
    )
    summary = _span_summary(
        spans, pattern_spans, [*pii_patterns.PATTERNS], ("kind", "start")
    )
    return annotated_docs.select("doc_id", *summary, n_tagged.alias("n_tagged"))


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the credentials in each document.

    The counts and ``base_sha256`` cover known patterns; ``spans`` also lists random-looking tokens.
    """
    annotated_docs = secret_scan.find_secrets(read_documents(spark, data_dir))
    spans = F.col("secrets")
    pattern_spans = F.filter(spans, lambda span: span["kind"] != secret_scan.RANDOM)
    summary = _span_summary(
        spans, pattern_spans, [*secret_scan.PATTERNS], ("start", "kind")
    )
    return annotated_docs.select("doc_id", *summary)


def predict_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language; a third is ``held_out`` of training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    model = train_language_model(
        docs.filter(~is_held_out), load_standard_vocabulary(tokenizer_dir)
    )
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring ASCII case."""
    return group_exact_duplicates(read_documents(spark, data_dir)).drop("recipe")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest ID in its group."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line in the corpus."""
    deduped_docs = drop_repeated_lines(
        read_documents(spark, data_dir), report_as="removed_lines"
    )
    return deduped_docs.selectExpr(
        "doc_id", "text", "bigint(size(removed_lines)) AS n_removed", "removed_lines"
    )


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that duplicate earlier ones, and report the removed spans."""
    deduped_docs = remove_repeated_units(read_documents(spark, data_dir))
    return deduped_docs.select("doc_id", "text", *_removal_summary(), "removed")


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all duplicated 200-byte substrings."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        *_removal_summary(),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's full or partial benchmark matches and their minimum edit distance."""
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    return find_leaks(docs, benchmark, LEAK_MATCH_CONFIG).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(leaks.item_id, ',') AS items",
        "array_min(leaks.edits) AS min_edits",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens, and list the segments with checksums."""
    return pack_with_checksums(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the standard tokenizer and limits, adding ``ids_crc32`` per segment."""
    return pack(
        docs, load_standard_encoding(tokenizer_dir), DOCUMENT_LIMITS
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _span_summary(
    spans: Column, pattern_spans: Column, kinds: Sequence[str], sort_keys: Sequence[str]
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(pattern_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return [
        *map(count_spans, kinds),
        F.sha2(format_spans(pattern_spans, kinds, sort_keys), 256).alias("base_sha256"),
        format_spans(spans, kinds, sort_keys).alias("spans"),
    ]


def _removal_summary() -> list[Column]:
    return [
        F.expr(
            "aggregate(removed, 0L, (total, x) -> total + x.end - x.start) AS n_removed"
        ),
        F.expr("bigint(size(removed)) AS n_spans"),
    ]
