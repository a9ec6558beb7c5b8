"""Deterministic pseudo-random column expressions.

Each value is a hash of the row's key, so it is stable across partitioning, row order and task
retries. ``rand()`` gives none of these guarantees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MD5_BYTES = 16
# Unrolling the normalisation enables Spark codegen, but the SQL grows quadratically with the rank.
_MAX_UNROLLED_RANK = 10


def uniform(key: str, seed: int, purpose: str) -> Column:
    """Return a uniform sample from (0, 1) per key, independent for each ``purpose``."""
    return F.expr(_uniform_sql(key, seed, purpose))


def random_unit_vector(key: str, rank: int, seed: int, spread: float = 1.0) -> Column:
    """Return a random unit vector centred on the all-ones direction.

    All components are positive when ``spread <= 1``; a large spread allows any direction.
    """
    components = [
        f"(1 + {spread!r}D * (2 * {_uniform_sql(key, seed, f'axis {axis}')} - 1))"
        for axis in range(rank)
    ]
    if rank > _MAX_UNROLLED_RANK:
        unit_vector_sql = (
            "aggregate(v, 0D, (s, x) -> s + x * x, s -> transform(v, x -> x / sqrt(s)))"
        )
        return F.expr(
            f"transform(array(array({', '.join(components)})), v -> {unit_vector_sql})[0]"
        )
    norm_sql = f"sqrt({' + '.join(f'{x} * {x}' for x in components)})"
    return F.expr(f"array({', '.join(f'{x} / {norm_sql}' for x in components)})")


def md5_vector(key: str, rank: int) -> Column:
    """Return a vector reproducible outside Spark: ``(byte + 1) / 256`` per byte of the key's MD5.

    Components beyond the first 16 use the MD5 of the key suffixed with ``:1``, ``:2`` and so on.
    """
    components = []
    for axis in range(rank):
        digest_idx, byte_idx = divmod(axis, MD5_BYTES)
        digest = (
            f"md5(string({key}) || ':{digest_idx}')"
            if digest_idx
            else f"md5(string({key}))"
        )
        components.append(
            f"(int(conv(substr({digest}, {2 * byte_idx + 1}, 2), 16, 10)) + 1) / 256D"
        )
    return F.expr(f"array({', '.join(components)})")


def _uniform_sql(key: str, seed: int, purpose: str) -> str:
    top_bits = f"shiftrightunsigned(xxhash64({key}, {seed}L, '{purpose}'), 12)"
    return f"(({top_bits} + 0.5D) / {2**52}D)"
