"""DuckDB reference queries for the recommendation jobs that don't use a model."""

from starweave.plans.shared_sql import LIKES

# For a user with n ratings, the top 3 unrated businesses are always among the n + 3 most popular.
POPULAR_UNRATED = f"""
WITH {LIKES},
chart AS (
    SELECT business_id, count(*) AS n_likers,
           row_number() OVER (ORDER BY count(*) DESC, business_id) AS place
    FROM likes GROUP BY business_id
),
reach AS (
    SELECT user_id, name AS user_name, unnest(range(1, count(stars) + 4)) AS place
    FROM reviewers LEFT JOIN ratings USING (user_id) GROUP BY user_id, name
),
unrated AS (
    SELECT * FROM reach JOIN chart USING (place) ANTI JOIN ratings USING (user_id, business_id)
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY place))::INT AS pos, user_name,
       business_id, name AS business_name, n_likers
FROM unrated LEFT JOIN businesses USING (business_id)
QUALIFY pos <= 3
ORDER BY user_id, pos DESC
"""
