"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from starweave.plans.shared_sql import (
    PARSED_REVIEW_LINES,
    RANK_ONE_PREDICTIONS,
    RATINGS,
)

DISTINCT_EXPORTED_RATINGS = f"""
WITH {PARSED_REVIEW_LINES}
SELECT DISTINCT review_id, user_id, business_id, stars FROM parsed WHERE status = 'ok'
"""

LATEST_RATINGS = f"""
WITH {RATINGS}
SELECT user_id, business_id, review_id, stars, reviewed_at
FROM ratings
QUALIFY row_number() OVER (
    PARTITION BY user_id, business_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
"""

WEEKLY_BUSINESS_RATINGS = f"""
WITH {RATINGS}
SELECT business_id, date_trunc('week', reviewed_at)::DATE AS week_start, count(*) AS n_reviews,
       count(*) FILTER (stars > 2) AS n_liked, avg(stars) AS mean_stars
FROM (SELECT DISTINCT * FROM ratings WHERE reviewed_at IS NOT NULL)
GROUP BY business_id, week_start
"""

DAILY_ERRORS = f"""
WITH {RATINGS},
train AS (SELECT * FROM ratings WHERE delivered_on < DATE '2024-01-01'),
test AS (SELECT * FROM ratings WHERE delivered_on >= DATE '2024-01-01'),
{RANK_ONE_PREDICTIONS}
SELECT delivered_on, count(*) AS n_ratings, count(prediction) AS n_scored,
       sqrt(avg((stars - prediction) ** 2)) AS rmse
FROM predicted GROUP BY delivered_on
"""
