"""Approximate top-k search using candidate shortlists shared by similar queries.

A query's top items depend only on its direction. Directions are quantized to a grid, and the index
is searched once per non-empty cell, using the mean direction of that cell's queries. Each query
then reranks only its cell's shortlist, entirely in the JVM. Search cost therefore scales with the
number of distinct directions rather than the number of users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.vectors import dot
from starweave.operators.search import VectorIndex
from starweave.operators.skew import lookup
from starweave.sources.scratch import materialize

RESOLUTION = 32
EXTRA_CANDIDATES = 3


def approximate_search(
    index: VectorIndex,
    queries: DataFrame,
    rank: int,
    k: int,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Approximate ``index.search``. Scores are exact, and most matches are in the true top ``k``.

    ``resolution`` is the number of grid steps per unit of the normalized vector. A finer grid
    improves recall but needs more searches. A query that is alone in its cell gets exact results.
    """
    if resolution < 1:
        raise ValueError(f"resolution must be positive, not {resolution}")
    vector = F.col("vector")
    vector_norm = F.greatest(F.sqrt(dot(vector, vector, rank)), F.lit(1e-300))
    direction = [vector[axis] / vector_norm for axis in range(rank)]
    quantized = queries.withColumn(
        "cell", F.xxhash64(*(F.floor(x * resolution) for x in direction))
    )
    centroids = quantized.groupBy(F.col("cell").alias("id")).agg(
        F.array(*map(F.avg, direction)).alias("vector")
    )
    shortlists = index.search(materialize(centroids), k + EXTRA_CANDIDATES)
    shortlists = materialize(
        shortlists.selectExpr("id AS cell", "matches AS shortlist")
    )

    # Unroll by position instead of using higher-order functions, so Spark can apply codegen.
    scores = [
        dot(vector, F.get("shortlist", n)["vector"], rank)
        for n in range(k + EXTRA_CANDIDATES)
    ]
    scored = (
        F.struct(x.alias("score"), F.lit(n).alias("place"))
        for n, x in enumerate(scores)
    )
    top_k = (
        F.get("shortlist", F.col("ranked")[n]["place"]).withField(
            "score", F.col("ranked")[n].score
        )
        for n in range(k)
    )
    matches = F.slice(F.array(*top_k), 1, F.size("shortlist"))
    return (
        lookup(quantized, {"cell": shortlists})
        .withColumn("ranked", F.sort_array(F.array(*scored), asc=False))
        .select(*queries.columns, matches.alias("matches"))
    )
