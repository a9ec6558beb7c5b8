"""Vector arithmetic on array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column, right: Column, rank: int) -> Column:
    """Return the dot product of two vectors of known rank, unrolled to enable Spark codegen."""
    products = [left[axis] * right[axis] for axis in range(rank)]
    return sum(products[1:], products[0])


def norm(vector: Column) -> Column:
    """Return the L2 norm of a vector of any rank."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def scale_vector(vector: Column, factor: Column | float) -> Column:
    """Multiply every component of a vector by ``factor``."""
    return F.transform(vector, lambda x: x * factor)


def is_finite_vector(vector: Column) -> Column:
    """True for a non-empty vector without null, NaN or infinite components."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & all_finite


def to_float_vector(vector_col: str) -> Column:
    """Cast a vector column to single precision, the format used for published vectors."""
    return F.col(vector_col).cast("array<float>").alias(vector_col)
