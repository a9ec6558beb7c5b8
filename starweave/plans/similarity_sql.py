"""DuckDB reference queries for the similarity jobs. Unlike the jobs, these compare all pairs."""

from starweave.plans.shared_sql import LIKES

BUSINESSES_WITH_SHARED_FANS = f"""
WITH {LIKES},
sized AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS n FROM likes),
pairs AS (
    SELECT a.business_id, b.business_id AS other_id, count(*) AS n_shared,
           count(*) / sqrt(max(a.n) * max(b.n)) AS similarity
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.business_id != b.business_id
    GROUP BY a.business_id, b.business_id HAVING count(*) >= 3
)
SELECT business_id,
       (row_number() OVER (
            PARTITION BY business_id ORDER BY round(similarity, 9) DESC, other_id))::INT AS pos,
       other_id, n_shared, similarity
FROM pairs QUALIFY pos <= 3
"""

USERS_WITH_SHARED_LIKES = f"""
WITH {LIKES},
sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM likes QUALIFY n >= 5)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
       count(*) / (max(a.n) + max(b.n) - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.business_id = b.business_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id HAVING jaccard >= 0.5
"""

HIGHEST_DOT_PRODUCTS = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector, len(embedding) AS width
    FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT a.vec_id, b.vec_id AS match_id, list_dot_product(a.vector, b.vector) AS score
    FROM usable a JOIN usable b ON a.width = b.width AND a.vec_id != b.vec_id
)
SELECT vec_id,
       (row_number() OVER (
            PARTITION BY vec_id ORDER BY round(score, 9) DESC, match_id))::INT AS pos,
       match_id, score
FROM scores QUALIFY pos <= 3
"""
