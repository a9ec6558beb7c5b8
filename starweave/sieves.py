"""Bloom filter pruning, so that only the rows affected by a join or aggregation are shuffled."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.limits import fits_broadcast
from starweave.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# The Bloom filter is stored as one 128-byte block per row, so this caps its size at 32 MiB.
MAX_BLOOM_FILTER_ROWS = 1 << 18

_WORDS_PER_ROW = 16
# The false positive rate is under 1% at the usual load and about 50% at the maximum load.
_USUAL_KEYS_PER_ROW, _MOST_KEYS_PER_ROW = 64, 512


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with an existing column."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name = f"_{name}"
    return name


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, persist_fn: Transform = materialize
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key definitely isn't.

    Broadcasts a Bloom filter of the keys to avoid shuffling ``df``. Returns ``(df, None)`` if
    there are so many keys that most rows would pass the filter.
    """
    n_keys = keys_df.count()
    if n_keys > MAX_BLOOM_FILTER_ROWS * _MOST_KEYS_PER_ROW:
        return df, None
    n_blocks = min(n_keys // _USUAL_KEYS_PER_ROW + 1, MAX_BLOOM_FILTER_ROWS)
    hash_col, block_col, words_col = (
        unique_column_name(df, f"sieve_{x}") for x in ("digest", "row", "words")
    )
    block_index = F.shiftrightunsigned(hash_col, 24) % n_blocks
    word_index = (F.shiftrightunsigned(hash_col, 18) % _WORDS_PER_ROW).cast("int")
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, int(({hash_col} >> {n}) & 63))" for n in (0, 6, 12))
    )

    word_aggs = (
        F.bit_or(F.when(word_index == n, bitmask).otherwise(0))
        for n in range(_WORDS_PER_ROW)
    )
    by_block = keys_df.select(F.xxhash64(key).alias(hash_col)).groupBy(
        block_index.alias(block_col)
    )
    bloom_filter = F.broadcast(
        persist_fn(by_block.agg(F.array(*word_aggs).alias(words_col)))
    )
    joined = df.withColumn(hash_col, F.xxhash64(key)).join(
        bloom_filter, block_index == F.col(block_col), "left"
    )
    might_contain = F.col(words_col)[word_index].bitwiseAND(bitmask) == bitmask
    conditions = might_contain, ~might_contain | might_contain.isNull()
    return tuple(
        joined.filter(condition).drop(hash_col, block_col, words_col)
        for condition in conditions
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all its columns, possibly with false positives.

    ``keys_df`` may contain duplicates. It is counted and then scanned, so it should be materialized.
    """
    if fits_broadcast(df):
        return df
    hash_col = unique_column_name(df, "key_hash")
    key_hash = F.xxhash64(
        *(F.col(key).cast(df.schema[key].dataType) for key in keys_df.columns)
    )
    hashed_keys = keys_df.select(key_hash.alias(hash_col))
    return split_by_bloom_filter(
        df.withColumn(hash_col, key_hash), hashed_keys, hash_col
    )[0].drop(hash_col)


def merge_duplicates(
    df: DataFrame, keys: Sequence[str], merge_fn: Transform
) -> DataFrame:
    """Apply ``merge_fn`` to a materialized ``df``; the result can be reread without a shuffle.

    ``merge_fn`` must process each key independently and leave rows with a unique key unchanged.
    Those rows are neither shuffled nor rewritten: only their key hash is shuffled.
    """
    if fits_broadcast(df):
        return materialize(merge_fn(df))
    hash_col = unique_column_name(df, "key_hash")
    hashed = df.withColumn(hash_col, F.xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed.groupBy(hash_col).count().filter("count > 1").select(hash_col)
    )
    candidates_df, unique_df = split_by_bloom_filter(hashed, duplicate_hashes, hash_col)
    merged = materialize(merge_fn(candidates_df.drop(hash_col)))
    return (
        merged if unique_df is None else merged.union(unique_df.select(merged.columns))
    )
