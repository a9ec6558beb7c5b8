"""Source table readers. Each table is a ``<name>.parquet`` file or directory in ``data_dir``."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from starweave.functions.ratings import is_valid_rating
from starweave.sides import Side
from starweave.sources import files

SCHEMAS = {
    "reviews": (
        "review_id string, user_id string, business_id string, stars double, useful int, "
        "text string, reviewed_at timestamp_ntz, delivered_on date"
    ),
    "reviewers": (
        "user_id string, name string, member_since timestamp_ntz, fans int, friends array<string>"
    ),
    "businesses": (
        "business_id string, name string, address string, city string, latitude double, "
        "longitude double, is_open int, categories string"
    ),
    "review_lines": "line_id bigint, line string",
    "reviewer_lines": "line_id bigint, line string",
    "business_lines": "line_id bigint, line string",
    "rec_requests": "request_id bigint, user_id string, requested_at timestamp_ntz",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Approximate micro-batch input size per core while a stream processes a backlog.
BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews that are valid ratings, including duplicates and repeat reviews."""
    return (
        read_table(spark, data_dir, "reviews")
        .filter(is_valid_rating())
        .drop("useful", "text")
    )


def read_names(spark: SparkSession, data_dir: str, side: Side) -> DataFrame:
    """Read the id and ``name`` of every registered user or listed business."""
    table_name = "reviewers" if side is Side.USER else "businesses"
    return read_table(spark, data_dir, table_name).select(side.key, "name")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table as a stream: existing files first, then new files as they arrive."""
    return stream_files(spark, table_path(data_dir, name), "parquet", SCHEMAS[name])


def stream_files(
    spark: SparkSession, path: str, file_format: str, schema: str
) -> DataFrame:
    """Read a directory of files, or a single file, as a stream."""
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so turn the file name into a glob.
        directory, file_name = posixpath.split(path)
        path = posixpath.join(directory, f"{{{file_name}}}")
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.option("maxBytesPerTrigger", batch_bytes).load(path)
