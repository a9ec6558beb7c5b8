"""DuckDB reference queries for the data preparation jobs."""

from starweave.plans.shared_sql import DICTIONARY, RATINGS, SIDES

ID_INDICES = f"WITH {DICTIONARY} SELECT * FROM dictionary"

INDEXED_RATINGS = f"""
WITH {DICTIONARY}
SELECT user_id, business_id, stars, u.id_no AS user_no, b.id_no AS business_no
FROM ratings
JOIN dictionary u ON u.side = 'user' AND u.id = user_id
JOIN dictionary b ON b.side = 'business' AND b.id = business_id
"""

EXTENDED_ID_INDICES = f"""
WITH {SIDES},
counts AS (
    SELECT side, id, count(*) AS n, count(*) FILTER (delivered_on < DATE '2024-01-01') AS n_old
    FROM sides GROUP BY side, id
)
SELECT side, id,
       (row_number() OVER (
            PARTITION BY side ORDER BY n_old DESC, if(n_old = 0, n, 0) DESC, id) - 1)::INT AS id_no,
       n_old = 0 AS is_new
FROM counts
"""

INDEXED_NAMES = f"""
WITH {DICTIONARY}
SELECT side, id_no, id, name FROM dictionary JOIN reviewers ON side = 'user' AND id = user_id
UNION ALL
SELECT side, id_no, id, name
FROM dictionary JOIN businesses ON side = 'business' AND id = business_id
"""

MOST_ACTIVE_USERS = f"""
WITH {DICTIONARY}
SELECT id_no AS user_no, id AS user_id, n_ratings, name AS user_name
FROM dictionary LEFT JOIN reviewers ON id = reviewers.user_id
WHERE side = 'user' AND id_no < 3
"""

RATED_AND_LIKED_SETS = f"""
WITH {RATINGS}
SELECT user_id,
       list_sort(list(DISTINCT business_id)) AS rated,
       coalesce(list_sort(list(DISTINCT business_id) FILTER (stars > 2)), []) AS liked,
       count(DISTINCT business_id) AS n_rated,
       count(DISTINCT business_id) FILTER (stars > 2) AS n_liked
FROM ratings GROUP BY user_id
"""
