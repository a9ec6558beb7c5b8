"""DuckDB reference queries for the evaluation jobs."""

from starweave.plans.shared_sql import HOLD_OUT, RANK_ONE_PREDICTIONS

_SCORED = f"""{HOLD_OUT}, {RANK_ONE_PREDICTIONS},
scored AS (SELECT * FROM predicted WHERE prediction IS NOT NULL)"""

_RANKED_BY_MEAN_STARS = f"""{_SCORED},
ranked AS (
    SELECT user_id, business_id, max(stars) > 2 AS is_liked,
           row_number() OVER (
               PARTITION BY user_id ORDER BY round(max(business_mean), 9) DESC, business_id) AS pos
    FROM scored GROUP BY user_id, business_id
)"""

COLD_START_COUNTS = f"""
WITH {HOLD_OUT}, {RANK_ONE_PREDICTIONS},
statuses(status, user_cold, business_cold) AS (
    VALUES ('scored', false, false), ('cold_user', true, false),
           ('cold_business', false, true), ('cold_both', true, true)
)
SELECT status, count(stars) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT business_id) AS n_businesses, avg(stars) AS mean_stars
FROM statuses LEFT JOIN predicted ON user_cold = (g IS NULL) AND business_cold = (f IS NULL)
GROUP BY status
"""

PREDICTOR_ERRORS = f"""
WITH {_SCORED},
errors AS (
    SELECT predictor,
           stars - CASE predictor WHEN 'overall_mean' THEN (SELECT avg(stars) FROM train)
                                  WHEN 'user_mean' THEN user_mean
                                  WHEN 'business_mean' THEN business_mean
                                  ELSE prediction END AS miss
    FROM (VALUES ('overall_mean'), ('user_mean'), ('business_mean'), ('rank_one')) t(predictor)
    LEFT JOIN scored ON true
)
SELECT predictor, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM errors GROUP BY predictor
"""

ERRORS_BY_ACTIVITY = f"""
WITH {_SCORED},
both_sides AS (
    SELECT 'user' AS side, user_n AS n, stars, prediction FROM scored
    UNION ALL SELECT 'business', business_n, stars, prediction FROM scored
)
SELECT side, (2 ** floor(log2(n)))::BIGINT AS band, count(*) AS n_scored, avg(stars) AS mean_stars,
       avg(prediction) AS mean_prediction, sqrt(avg((stars - prediction) ** 2)) AS rmse,
       count(*) FILTER (round(prediction, 6) NOT BETWEEN 1 AND 5) AS n_off_scale
FROM both_sides GROUP BY side, band
"""

TOP_THREE_AND_LIKED = f"""
WITH {_RANKED_BY_MEAN_STARS}
SELECT user_id, count(*) AS n_ranked,
       list(business_id ORDER BY pos) FILTER (pos <= 3) AS top_three,
       list(business_id ORDER BY business_id) FILTER (is_liked) AS liked,
       (count(*) FILTER (is_liked AND pos <= 3))::INT AS hits
FROM ranked GROUP BY user_id HAVING bool_or(is_liked)
"""

RANKING_MEASURES = f"""
WITH {_RANKED_BY_MEAN_STARS},
depths(k) AS (VALUES (3), (5)),
liked AS (
    SELECT user_id, pos, row_number() OVER (PARTITION BY user_id ORDER BY pos) AS nth
    FROM ranked WHERE is_liked
),
users AS (
    SELECT user_id, count(*) AS n_liked, avg(nth / pos) AS avg_precision, list(pos) AS places
    FROM liked GROUP BY user_id
),
hits AS (
    SELECT *, len([place FOR place IN places IF place <= k]) AS n_hits
    FROM depths LEFT JOIN users ON true
)
SELECT k, count(user_id) AS n_users, avg(avg_precision) AS mean_avg_precision,
       avg(n_hits / k) AS precision_at_k, avg(n_hits / n_liked) AS recall_at_k
FROM hits GROUP BY k
"""

SWAPPED_RANKING_MEASURES = f"""
WITH {_SCORED},
pairs AS (
    SELECT user_id, business_id, max(stars) > 2 AS is_liked,
           row_number() OVER (PARTITION BY user_id ORDER BY business_id) <= 3 AS in_truth,
           least(count(*) OVER (PARTITION BY user_id), 3) AS n_truth
    FROM scored GROUP BY user_id, business_id
),
listed AS (
    SELECT *, row_number() OVER so_far AS pos, sum(in_truth::INT) OVER so_far AS hits
    FROM pairs WHERE is_liked
    WINDOW so_far AS (PARTITION BY user_id ORDER BY business_id)
),
users AS (
    SELECT sum(if(in_truth, hits / pos, 0)) / max(n_truth) AS avg_precision,
           count(*) FILTER (in_truth AND pos <= 3) / 3 AS at_3,
           count(*) FILTER (in_truth AND pos <= 5) / 5 AS at_5
    FROM listed GROUP BY user_id
)
SELECT count(*) AS n_users, avg(avg_precision) AS mean_avg_precision,
       avg(at_3) AS precision_at_3, avg(at_5) AS precision_at_5
FROM users
"""
