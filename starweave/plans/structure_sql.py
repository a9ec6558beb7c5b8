"""DuckDB reference queries for the jobs that analyse the rating matrix's structure."""

from starweave.plans.shared_sql import RATINGS, SIDES

ACTIVITY_BANDS = f"""
WITH {SIDES},
ids AS (
    SELECT side, id, count(*) AS n, count(DISTINCT (user_id, business_id)) AS pairs,
           sum(stars) AS total
    FROM sides GROUP BY side, id
)
SELECT side, (2 ** floor(log2(n)))::BIGINT AS band, count(*) AS n_ids, sum(n)::BIGINT AS n_ratings,
       sum(pairs)::BIGINT AS n_pairs, max(n) AS max_ratings, sum(total) / sum(n) AS mean_stars
FROM ids GROUP BY side, band
"""

# Label propagation: each edge takes the minimum label at either endpoint until no label changes.
CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {RATINGS},
spread(step, user_id, business_id, label, changed) AS (
    SELECT DISTINCT 0, user_id, business_id, business_id, true FROM ratings
    UNION ALL
    SELECT step + 1, user_id, business_id, lowest, lowest != label
    FROM (
        SELECT *, bool_or(changed) OVER () AS unsettled,
               least(min(label) OVER (PARTITION BY user_id),
                     min(label) OVER (PARTITION BY business_id)) AS lowest
        FROM spread
    )
    WHERE unsettled
),
links AS (SELECT * FROM spread WHERE step = (SELECT max(step) FROM spread)),
sizes AS (
    SELECT label, count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses
    FROM links GROUP BY label
),
members AS (
    SELECT 'user' AS side, user_id AS id, label FROM links
    UNION SELECT 'business', business_id, label FROM links
)
SELECT side, id, label AS component, n_users, n_businesses FROM members JOIN sizes USING (label)
"""

# Compute the 3-core by repeatedly dropping edges that have an endpoint of degree less than 3.
DENSE_CORE = f"""
WITH RECURSIVE {RATINGS},
peeled(user_id, business_id, settled) AS (
    SELECT DISTINCT user_id, business_id, false FROM ratings
    UNION ALL
    SELECT user_id, business_id, all_strong
    FROM (
        SELECT *, bool_and(strong) OVER () AS all_strong
        FROM (
            SELECT *, count(*) OVER (PARTITION BY user_id) >= 3
                      AND count(*) OVER (PARTITION BY business_id) >= 3 AS strong
            FROM peeled WHERE NOT settled
        )
    )
    WHERE strong
)
SELECT 'user' AS side, user_id AS id, count(*) AS n_partners
FROM peeled WHERE settled GROUP BY user_id
UNION ALL
SELECT 'business', business_id, count(*) FROM peeled WHERE settled GROUP BY business_id
"""
