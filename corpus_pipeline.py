"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns, including any extra ones. Empty input gives
empty output, and nulls in columns other than ``text`` never cause a document to be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.corpus import (
    read_benchmark,
    read_documents,
    store,
    unique_column_name,
)
from starweave.llm.decontamination import drop_contaminated
from starweave.llm.jobs import (
    LEAK_MATCH_CONFIG,
    pack_with_checksums,
    load_standard_vocabulary,
)
from starweave.llm.language import filter_by_language, train_language_model
from starweave.llm.line_dedup import drop_repeated_lines
from starweave.llm.simhash import drop_near_duplicates
from starweave.sources.scratch import drop_materialized, frees_intermediates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents and drop those in clearly unknown ones.

    Null texts and texts with no letters are dropped. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(
        docs, train_language_model(docs, load_standard_vocabulary())
    )


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and drop documents that become blank.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank pass through
    unchanged, and duplicate rows get the same result.
    """
    removed_col = unique_column_name(docs, "removed")
    deduped_df = drop_repeated_lines(docs, report_as=removed_col)
    is_unchanged = F.size(removed_col) == 0
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(n_chars)
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S")).drop(
        removed_col
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster; blank texts and duplicate rows form clusters too."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``data_dir``. Null texts are kept.

    A partial match is enough, because line dedup may have removed the rest of the item.
    """
    return drop_contaminated(docs, read_benchmark(spark, data_dir), LEAK_MATCH_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row and pack it into sequences; a null text yields only the end token."""
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


@frees_intermediates
def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, data_dir))
        drop_materialized(previous_docs)
    return docs
