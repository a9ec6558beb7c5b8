"""Utilities for reading a corpus and joining annotations to it with minimal shuffling of text."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.limits import fits_broadcast, repartition_small_input
from starweave.operators.skew import lookup
from starweave.sieves import split_by_bloom_filter, unique_column_name
from starweave.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id, text, lang, source, n_chars``."""
    return repartition_small_input(spark.read.parquet(f"{data_dir}/documents.parquet"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table: the ``item_id`` and ``text`` of every evaluation item."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def doc_key() -> Column:
    """Build the ``doc`` join key, which distinguishes documents even with null or duplicate ids."""
    return F.struct("doc_id", F.hash("text").alias("version")).alias("doc")


def store(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate table and have Spark clean up its shuffle files immediately."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return a materialized table of the ``key`` values that occur in more than one row."""
    return store(rows.groupBy(key).count().filter("count > 1").select(key))


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Bloom-filter rows by a materialized table's keys without a shuffle. May keep false positives."""
    return split_by_bloom_filter(rows, keys_df, key, store)[0]


def selective_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, like: DataFrame | None = None
) -> DataFrame:
    """Inner join a large, possibly skewed DataFrame to a materialized table that few rows match.

    Pass ``like``, a DataFrame with the same hot keys, when ``rows`` is expensive to compute.
    """
    return lookup(
        prefilter_by_keys(rows, lookup_df, key),
        {key: lookup_df},
        like=rows if like is None else like,
    )


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a materialized table of :func:`doc_key` and one value, added as ``output_col``."""
    key = unique_column_name(docs, f"{output_col}_key")
    annotations_df = annotations_df.toDF(key, output_col)
    keyed = docs.drop(output_col).withColumn(key, doc_key())
    candidates, unmatched = (
        (keyed, None)
        if fits_broadcast(annotations_df)
        else split_by_bloom_filter(keyed, annotations_df, key, store)
    )
    annotated = candidates.join(annotations_df, key, "left")
    if unmatched is not None:
        annotated = annotated.unionByName(unmatched, allowMissingColumns=True)
    return annotated.drop(key)
