"""Skew-resistant joins for data where one key holds a large fraction of the rows.

Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle,
and never in a stateful stream or a cogroup, so this module detects and salts hot keys itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.limits import HOT_KEY_ROWS, fits_broadcast
from starweave.sources.scratch import materialize

SALT_COLUMN = "_salt"
# Caps the broadcast list of hot keys. Any other key holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000
# Using more salt buckets than a stage has tasks would only replicate the other input further.
_MAX_JOIN_SALT_BUCKETS = 100_000
# Sampled rows per salt bucket when estimating key counts, which gives an error of about 10%.
_SAMPLES_PER_BUCKET = 100


class Salting:
    """Detects the hot keys of a table and splits each into salt buckets.

    :meth:`spread` distributes a hot key's rows across its buckets and :meth:`replicate` copies the
    other input to every bucket, so the two can be joined on :attr:`keys`. Both are no-ops if there
    are no hot keys. Set ``rows_per_bucket`` when a row costs more to process than in a plain join.
    If ``rows`` already holds per-key counts, pass that column's name as ``counted_in``; otherwise
    counts are estimated from a sample.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_bucket: int | None = None,
        counted_in: str | None = None,
    ):
        self._key_hash = F.xxhash64(*keys)
        self._hot = None
        default_bucket_rows = HOT_KEY_ROWS.of(rows.sparkSession)
        if counted_in:
            sizes = rows.select(
                self._key_hash,
                F.col(counted_in) / (rows_per_bucket or default_bucket_rows),
            )
            self._hot = self._largest(sizes, _MAX_JOIN_SALT_BUCKETS)
        elif rows_per_bucket:
            self._hot = self._largest(self._sampled_sizes(rows, rows_per_bucket))
        elif not fits_broadcast(rows):
            self._hot = self._largest(
                self._sampled_sizes(rows, default_bucket_rows), _MAX_JOIN_SALT_BUCKETS
            )
        self.keys = list(keys) if self._hot is None else [*keys, SALT_COLUMN]

    def spread(self, rows: DataFrame, by: Column | None = None) -> DataFrame:
        """Assign each row a salt bucket from the numeric column ``by``, or else its partition id.

        Unlike a random salt, both are deterministic across task retries, and the partition id
        also separates exact duplicate rows.
        """
        salt_source = F.spark_partition_id() if by is None else by
        return self._with_salt(rows, F.pmod(salt_source, self._pieces()).cast("int"))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return self._with_salt(
            rows, F.explode(F.sequence(F.lit(0), self._pieces() - 1))
        )

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join the skewed ``rows`` to a ``table`` that has few rows per key."""
        return (
            self.spread(rows)
            .join(self.replicate(table), self.keys, how)
            .drop(SALT_COLUMN)
        )

    def _sampled_sizes(self, rows: DataFrame, rows_per_bucket: int) -> DataFrame:
        """Return each key's hash and its bucket count, estimated from a sample."""
        samples_per_bucket = min(rows_per_bucket, _SAMPLES_PER_BUCKET)
        by_key = rows.sample(samples_per_bucket / rows_per_bucket, seed=0).groupBy(
            self._key_hash
        )
        return by_key.agg(F.count("*") / samples_per_bucket)

    @staticmethod
    def _largest(sizes: DataFrame, max_buckets: int | None = None) -> DataFrame | None:
        hot_keys = (
            sizes.toDF("_hot_key", "_pieces")
            .withColumn(
                "_pieces", F.least(F.ceil("_pieces"), F.lit(max_buckets)).cast("int")
            )
            .filter("_pieces > 1")
            .orderBy(F.desc("_pieces"), "_hot_key")
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )
        return sizes.sparkSession.createDataFrame(hot_keys) if len(hot_keys) else None

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            return rows
        joined = rows.join(
            F.broadcast(self._hot), self._key_hash == F.col("_hot_key"), "left"
        )
        return joined.select(*rows.columns, salt.alias(SALT_COLUMN))

    @staticmethod
    def _pieces() -> Column:
        return F.expr("coalesce(_pieces, 1)")


def lookup(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to materialized lookup tables that have few rows per key.

    Tables within the broadcast limit are broadcast; larger ones are joined with hot keys salted.

    Args:
        tables: mapping from join key column to lookup table.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        like: a DataFrame with the same hot keys, sampled instead of ``rows`` when that is a stream
            or is expensive to compute.
    """
    broadcast_keys = [key for key, table in tables.items() if fits_broadcast(table)]
    joined = rows
    # Run the shuffle joins first to avoid shuffling the columns of the broadcast tables.
    for key in (key for key in tables if key not in broadcast_keys):
        joined = Salting(rows if like is None else like, [key]).join(
            joined, tables[key], how
        )
    for key in broadcast_keys:
        joined = joined.join(F.broadcast(tables[key]), key, how)
    return joined


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if too large to broadcast, so samples and joins don't recompute it."""
    return rows if fits_broadcast(rows) else materialize(rows)


def lookup_reading_once(
    rows: DataFrame, tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Like :func:`lookup`, but materialize ``rows`` first if it must be sampled for hot keys."""
    needs_salt = not all(map(fits_broadcast, tables.values()))
    return lookup(materialize_if_large(rows) if needs_salt else rows, tables, how)


def prefilter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys in the small, materialized ``rows`` without a shuffle.

    Returns the table unchanged if it can be broadcast itself, or if ``rows`` cannot.
    """
    if fits_broadcast(table) or not fits_broadcast(rows):
        return table
    return materialize(table.join(F.broadcast(rows.select(key)), key, "left_semi"))
