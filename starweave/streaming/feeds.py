"""Streaming table definitions. Each takes a streaming DataFrame and the path of its sink table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.ratings import is_liked, unpivot_sides
from starweave.operators.factorization import rename_factors_for_join
from starweave.operators.indexing import CountingDictionary
from starweave.operators.losses import ExplicitLoss
from starweave.operators.matrix import ratings_to_cells
from starweave.operators.metrics import squared_error
from starweave.operators.model import FactorModel
from starweave.operators.skew import lookup, prefilter_by_keys
from starweave.sides import Side
from starweave.sources.changelog import AppendTable, TotalsTable, UpsertTable
from starweave.sources.exports import OK, RATING_EXPORT
from starweave.sources.scratch import materialize
from starweave.streaming.feed import (
    StreamingTable,
    count_rows_by_key,
    deduplicate_stream,
)


def distinct_ratings(lines: DataFrame, path: str) -> StreamingTable:
    """Parse ratings from JSON lines and append each once, however late its duplicates arrive."""
    valid = RATING_EXPORT.parse(lines).filter(F.col("status") == OK)
    return _build_append_stream(
        deduplicate_stream(valid.select(*RATING_EXPORT.ids, "stars")), path
    )


def rejected_lines(lines: DataFrame, path: str) -> StreamingTable:
    """Append the JSON lines that contain no valid rating, with their parse status."""
    rejected = RATING_EXPORT.parse(lines).filter(F.col("status") != OK)
    return _build_append_stream(rejected.select("status", "line"), path)


def latest_ratings(ratings: DataFrame, path: str) -> StreamingTable:
    """Upsert the latest rating per user and business.

    Null timestamps sort as oldest, and ties go to the higher review id.
    """
    keys = ["user_id", "business_id"]
    latest = ratings.groupBy(*keys).agg(
        F.expr("max(struct(reviewed_at, review_id, stars)) newest")
    )
    changes = latest.select(
        *keys, "newest.review_id", "newest.stars", "newest.reviewed_at"
    )
    return _build_upsert_stream(changes, path, keys)


def id_numbers(ratings: DataFrame, path: str) -> StreamingTable:
    """Maintain ``side, id, id_no, n_ratings``, assigning each new id its side's next index."""
    counts = count_rows_by_key(ratings.select(unpivot_sides("id")), ["side", "id"])
    table = CountingDictionary(ratings.sparkSession, path)
    return StreamingTable(counts.withColumnRenamed("n_rows", "n_ratings"), table)


def weekly_totals(ratings: DataFrame, path: str) -> StreamingTable:
    """Deduplicate and aggregate ``n_reviews, n_liked, total_stars`` by business and review week."""
    week_start = F.date_sub(F.to_date("reviewed_at"), F.weekday("reviewed_at")).alias(
        "week_start"
    )
    dated_ratings = ratings.filter("reviewed_at IS NOT NULL")
    keys = ["business_id", "week_start"]

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys).agg(
            F.count("*").alias("n_reviews"),
            F.count_if(is_liked()).alias("n_liked"),
            F.sum("stars").alias("total_stars"),
        )

    reviews = deduplicate_stream(
        dated_ratings.select("review_id", "business_id", week_start, "stars")
    )
    table = TotalsTable(
        ratings.sparkSession, path, aggregate_batch(reviews).schema, keys
    )
    return StreamingTable(reviews, table, aggregate_batch)


def daily_errors(ratings: DataFrame, path: str, model: FactorModel) -> StreamingTable:
    """Aggregate ``n_ratings, n_scored, squared_error`` for a frozen model by delivery date."""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        batch = materialize(batch)
        users, businesses = (
            prefilter_by_keys(
                model.table(side), batch.selectExpr(f"{side.key} AS id"), "id"
            )
            for side in Side
        )
        pruned_model = FactorModel(users, businesses, model.settings)
        scored = pruned_model.predict(batch, keep_cold=True, like=batch)
        return scored.groupBy("delivered_on").agg(
            F.count("*").alias("n_ratings"),
            F.count("prediction").alias("n_scored"),
            F.sum(squared_error()).alias("squared_error"),
        )

    schema = (
        "delivered_on date, n_ratings bigint, n_scored bigint, squared_error double"
    )
    table = TotalsTable(ratings.sparkSession, path, schema, ["delivered_on"])
    return StreamingTable(
        ratings.select("user_id", "business_id", "stars", "delivered_on"),
        table,
        aggregate_batch,
    )


def user_vectors(
    ratings: DataFrame, path: str, model: FactorModel, history: DataFrame
) -> StreamingTable:
    """Upsert each user's least-squares vector, holding the model's business factors fixed.

    The state per user is their normal equations, whose size doesn't grow with their rating count.
    ``history`` is a static table of ratings that the join uses to detect hot business keys.
    """
    business_factors = {
        "business_id": rename_factors_for_join(model.businesses, Side.BUSINESS)
    }
    joined = lookup(ratings_to_cells(ratings), business_factors, like=history)
    users = ExplicitLoss.of(model.settings).best_vectors(joined, Side.USER)
    return _build_upsert_stream(users.select("id", "n_ratings", "vector"), path, ["id"])


def serve_requests(
    requests: DataFrame,
    path: str,
    recommendations: DataFrame,
    popular_ids: Sequence[str],
) -> StreamingTable:
    """Serve each request once from ``recommendations``, falling back to ``popular_ids``."""

    def build_responses(batch: DataFrame) -> DataFrame:
        fallback = F.lit(list(popular_ids)).cast("array<string>")
        batch = materialize(batch)
        return lookup(
            batch,
            {"user_id": prefilter_by_keys(recommendations, batch, "user_id")},
            "left",
        ).withColumns(
            {
                "source": F.when(F.isnull("business_ids"), "popular").otherwise(
                    "model"
                ),
                "business_ids": F.coalesce("business_ids", fallback),
            }
        )

    schema = (
        "request_id bigint, user_id string, source string, business_ids array<string>, "
        "user_vector array<float>, business_vectors array<array<float>>"
    )
    table = AppendTable(requests.sparkSession, path, schema)
    return StreamingTable(
        deduplicate_stream(requests.select("request_id", "user_id")),
        table,
        build_responses,
    )


def _build_append_stream(stream: DataFrame, path: str) -> StreamingTable:
    return StreamingTable(stream, AppendTable(stream.sparkSession, path, stream.schema))


def _build_upsert_stream(
    changes: DataFrame, path: str, keys: Sequence[str]
) -> StreamingTable:
    return StreamingTable(
        changes, UpsertTable(changes.sparkSession, path, changes.schema, keys)
    )
