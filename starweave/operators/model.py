"""Matrix factorization models: configuration, factor tables, prediction and persistence."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.vectors import to_float_vector, dot
from starweave.operators.skew import lookup, lookup_reading_once
from starweave.sides import Side
from starweave.sources.store import Draft, VersionedStore, Version

DEFAULT_SEED = 7


@dataclass(frozen=True)
class Settings:
    """Training configuration for alternating least squares.

    Attributes:
        rank: number of latent factors.
        reg: L2 regularisation strength, scaled by each id's rating count.
        sweeps: number of ALS iterations; each solves for businesses, then users.
        nonnegative: constrain the factors to be non-negative.
        implicit: train on implicit feedback, using ratings as confidence rather than as targets.
        alpha: confidence added per star; only used if ``implicit``.
        start: user factor initialisation: ``seeded`` random unit vectors or the id's MD5 ``digest``.
        seed: random seed for the ``seeded`` initialisation.
        user_blocks, business_blocks: partition counts for the factor tables. They don't affect the
            factor values, and by default Spark chooses them based on data size.
    """

    rank: int = 3
    reg: float = 0.01
    sweeps: int = 1
    nonnegative: bool = False
    implicit: bool = False
    alpha: float = 1.0
    start: Literal["seeded", "digest"] = "seeded"
    seed: int = DEFAULT_SEED
    user_blocks: int | None = None
    business_blocks: int | None = None

    def __post_init__(self) -> None:
        if self.rank < 1 or self.sweeps < 1 or not self.reg > 0 or not self.alpha >= 0:
            raise ValueError(
                f"rank, sweeps and reg must be positive, alpha not negative: {self}"
            )
        if self.start not in ("seeded", "digest"):
            raise ValueError(f"start must be 'seeded' or 'digest', not {self.start!r}")
        if any(
            n is not None and n < 1 for n in (self.user_blocks, self.business_blocks)
        ):
            raise ValueError(f"block counts must be positive: {self}")

    def effective(self) -> Settings:
        """Return a copy with block counts and any unused ``alpha`` reset; neither affects the fit."""
        alpha = self.alpha if self.implicit else Settings.alpha
        return replace(self, alpha=alpha, user_blocks=None, business_blocks=None)


# At rank 1 there is only one positive unit vector, so the seed has no effect: a business's factor
# is its mean rating divided by 1.01, and a user's factor is the ridge fit to those factors.
RANK_ONE = Settings(rank=1)


@dataclass(frozen=True)
class FactorModel:
    """Factor vectors for all trained users and businesses, whose dot product predicts the rating.

    Both tables are materialized and contain at least ``id, n_ratings, mean_stars, vector``.
    """

    users: DataFrame
    businesses: DataFrame
    settings: Settings

    def table(self, side: Side) -> DataFrame:
        """Return the factor table for one side."""
        return self.users if side is Side.USER else self.businesses

    def vectors(self) -> DataFrame:
        """Return the user and business factors as a single table for publishing."""
        return union_sides(self.users, self.businesses)

    def predict(
        self,
        ratings: DataFrame,
        *,
        keep_cold: bool = False,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Add the unclamped ``prediction`` and each side's columns as ``user_*``, ``business_*``.

        Cold-start rows (unseen user or business) are dropped, or get nulls if ``keep_cold`` is set.
        ``like`` supplies materialized ratings for hot key detection; streaming input requires it.
        """
        tables = {
            side.key: self.table(side).selectExpr(
                *[
                    f"{x} AS {side.value}_{x}"
                    for x in ("id", "n_ratings", "mean_stars", "vector")
                ]
            )
            for side in Side
        }
        join = lookup_reading_once if like is None else partial(lookup, like=like)
        # Join businesses first, as the first join's vectors go through the second join's shuffle.
        # Businesses have more ratings than users, so their vectors repeat and compress better.
        joined = join(
            ratings, dict(reversed(tables.items())), "left" if keep_cold else "inner"
        )
        factor_cols = [name for table in tables.values() for name in table.columns]
        output_cols = dict.fromkeys(
            ["business_id", "user_id", *ratings.columns, *factor_cols]
        )
        score = dot(F.col("user_vector"), F.col("business_vector"), self.settings.rank)
        return joined.select(*output_cols).withColumn("prediction", score)

    def save(
        self, store: VersionedStore, label: str = "model", **facts: Any
    ) -> Version:
        """Write the model as the store's next version."""
        draft = store.draft(label)
        draft.write_all({side.value: self.table(side) for side in Side})
        return self.commit(draft, **facts)

    def commit(self, draft: Draft, **facts: Any) -> Version:
        """Commit ``draft`` with the model's settings; it must already contain the factor tables."""
        return draft.commit(settings=asdict(self.settings), **facts)

    @classmethod
    def load(cls, version: Version) -> FactorModel:
        """Load the model saved as ``version``."""
        users, businesses = (version.table(side.value) for side in Side)
        return cls(users, businesses, Settings(**version.facts["settings"]))


def union_sides(users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Union both tables, adding ``side`` and casting vectors to float; missing columns are null."""
    combined = users.withColumn("side", F.lit(Side.USER.value)).unionByName(
        businesses.withColumn("side", F.lit(Side.BUSINESS.value)),
        allowMissingColumns=True,
    )
    return combined.withColumn("vector", to_float_vector("vector"))
