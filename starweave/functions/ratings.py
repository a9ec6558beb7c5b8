"""Column expressions for validating and transforming star ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starweave.sides import Side

MIN_STARS = 1.0
MAX_STARS = 5.0
LIKE_THRESHOLD = 2.0


def is_valid_stars(stars: Column) -> Column:
    """True for values from one to five stars; false otherwise, including for null and NaN."""
    return stars.isNotNull() & stars.between(MIN_STARS, MAX_STARS)


def clamp_stars(stars: Column) -> Column:
    """Clamp values to the valid star range, preserving nulls."""
    return (
        F.when(stars < MIN_STARS, MIN_STARS)
        .when(stars > MAX_STARS, MAX_STARS)
        .otherwise(stars)
    )


def is_valid_rating() -> Column:
    """True for a review with non-null ``user_id`` and ``business_id`` and valid ``stars``."""
    has_ids = F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
    return has_ids & is_valid_stars(F.col("stars"))


def is_liked(threshold: float = LIKE_THRESHOLD) -> Column:
    """True for a rating with more than ``threshold`` stars."""
    return F.col("stars") > threshold


def activity_bucket(count_col: str) -> Column:
    """Round a positive count down to a power of two."""
    return F.expr(f"shiftleft(1L, length(bin({count_col})) - 1)")


def unpivot_sides(*suffixes: str) -> Column:
    """Unpivot ``user_*`` and ``business_*`` columns into two rows, one per side.

    ``unpivot_sides("id")`` turns ``user_id, business_id`` into two rows of ``side, id``.
    """
    structs = [
        F.struct(
            F.lit(side.value).alias("side"),
            *[F.col(f"{side.value}_{suffix}").alias(suffix) for suffix in suffixes],
        )
        for side in Side
    ]
    return F.inline(F.array(*structs))
