"""DuckDB reference queries for the experiment jobs."""

from starweave.plans.shared_sql import RATINGS

YEARLY_BACKTEST = f"""
WITH {RATINGS},
test AS (SELECT *, year(reviewed_at)::INT AS test_year FROM ratings WHERE reviewed_at IS NOT NULL),
train AS (
    SELECT later.test_year, user_id, business_id, stars
    FROM (SELECT DISTINCT test_year FROM test) later JOIN test ON test.test_year < later.test_year
),
business_factors AS (
    SELECT test_year, business_id, avg(stars) / 1.01 AS f FROM train GROUP BY ALL
),
user_factors AS (
    SELECT test_year, user_id, sum(stars * f) / sum(f * f + 0.01) AS g
    FROM train JOIN business_factors USING (test_year, business_id) GROUP BY ALL
),
sizes AS (SELECT test_year, count(*) AS n FROM train GROUP BY test_year)
SELECT test_year, coalesce(max(n), 0) AS n_train, count(*) AS n_test, count(f * g) AS n_scored,
       sqrt(avg((stars - f * g) ** 2)) AS rmse
FROM test
LEFT JOIN business_factors USING (test_year, business_id)
LEFT JOIN user_factors USING (test_year, user_id)
LEFT JOIN sizes USING (test_year)
GROUP BY test_year
"""
