"""Recommendation explanations of the form "because you rated ..."."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.ridge import components, gram_sums, solve
from starweave.functions.vectors import dot
from starweave.operators.factorization import rename_factors_for_join
from starweave.operators.matrix import aggregate_cells
from starweave.operators.model import FactorModel
from starweave.operators.recommendations import explode_matches
from starweave.operators.skew import lookup
from starweave.sides import Side
from starweave.sources.scratch import materialize


def strongest_reasons(
    recs: DataFrame, model: FactorModel, ratings: DataFrame
) -> DataFrame:
    """For each recommendation, find the rated business that contributes most to its score.

    A user's vector is linear in their ratings, so each score decomposes exactly into one term per
    business they rated (Hu, Koren and Volinsky, 2008). ``ratings`` must be the data that the user
    vectors were fitted on. Returns ``user_id, pos, business_id, score`` with the ``reason_id``, the
    user's mean rating of it (``reason_stars``), and its ``contribution``.
    """
    settings = model.settings
    if settings.implicit or settings.nonnegative:
        raise ValueError(
            "only the scores of an unconstrained explicit model split into terms"
        )
    business_factors = {
        "business_id": rename_factors_for_join(model.businesses, Side.BUSINESS)
    }
    rated = materialize(
        lookup(aggregate_cells(ratings), business_factors, like=ratings)
    )

    equations = rated.groupBy(F.col("user_id").alias("id")).agg(
        F.sum("n").alias("n_ratings"),
        *gram_sums(components("partner", settings.rank), "n"),
    )
    moments = {
        f"moment_{dim}": F.col("match_vector")[dim] for dim in range(settings.rank)
    }
    matches = explode_matches(recs.select("id", "matches").join(equations, "id"))
    weights = solve(
        matches.withColumns(moments), settings.rank, f"{settings.reg!r}D * n_ratings"
    )
    weights = weights.selectExpr(
        "id AS user_id", "pos", "match_id", "score", "vector AS weights"
    )

    contribution = F.col("total") * dot(
        F.col("weights"), F.col("partner"), settings.rank
    )
    reason = F.struct(
        contribution.alias("contribution"),
        F.col("business_id").alias("reason_id"),
        F.expr("total / n AS reason_stars"),
    )
    terms = lookup(rated, {"user_id": materialize(weights)})
    top_terms = terms.groupBy("user_id", "pos", "match_id", "score").agg(
        F.max(reason).alias("top")
    )
    return top_terms.selectExpr(
        *("user_id", "pos", "match_id AS business_id", "score"),
        *("top.reason_id", "top.reason_stars", "top.contribution"),
    )
