"""Input fingerprints that let a rerun distinguish already processed input from new input."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.sources import files


def rows_fingerprint(df: DataFrame) -> str:
    """Return a hash that depends on row values and duplicate counts, but not on row order."""
    hash_sum = F.sum(F.xxhash64(*df.columns).cast("decimal(20)"))
    summary = tuple(df.agg(F.count("*"), hash_sum).first())
    return hashlib.sha256(repr(summary).encode()).hexdigest()[:16]


def ratings_fingerprint(ratings: DataFrame) -> str:
    """Return a hash of the rating columns that a model depends on."""
    return rows_fingerprint(ratings.select("user_id", "business_id", "stars"))


def files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a hash that changes when a file under the paths is added, removed or rewritten."""
    return rows_fingerprint(files.list_data_files(spark, *paths))
