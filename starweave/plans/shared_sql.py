"""Common table expressions shared by the DuckDB reference queries."""

RATINGS = """
ratings AS (
    SELECT review_id, user_id, business_id, stars, reviewed_at, delivered_on
    FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL
      AND NOT isnan(stars) AND stars BETWEEN 1 AND 5
)"""

# Each rating appears twice: once keyed by user and once keyed by business.
SIDES = f"""{RATINGS},
sides AS (
    SELECT 'user' AS side, user_id AS id, * FROM ratings
    UNION ALL
    SELECT 'business', business_id, * FROM ratings
)"""

DICTIONARY = f"""{SIDES},
dictionary AS (
    SELECT side, id,
           (row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, id) - 1)::INT AS id_no,
           count(*) AS n_ratings
    FROM sides GROUP BY side, id
)"""

LIKES = f"""{RATINGS},
likes AS (SELECT DISTINCT user_id, business_id FROM ratings WHERE stars > 2)"""

HOLD_OUT = f"""{RATINGS},
train AS (SELECT * FROM ratings WHERE md5(review_id) < 'cccc'),
test AS (SELECT * FROM ratings WHERE md5(review_id) >= 'cccc')"""

# Requires the ``train`` and ``test`` CTEs. The prediction is null for ids not seen in training.
RANK_ONE_PREDICTIONS = """
business_factors AS (
    SELECT business_id, count(*) AS business_n, avg(stars) AS business_mean, avg(stars) / 1.01 AS f
    FROM train GROUP BY business_id
),
user_factors AS (
    SELECT user_id, count(*) AS user_n, avg(stars) AS user_mean,
           sum(stars * f) / sum(f * f + 0.01) AS g
    FROM train JOIN business_factors USING (business_id) GROUP BY user_id
),
predicted AS (
    SELECT *, f * g AS prediction
    FROM test LEFT JOIN business_factors USING (business_id) LEFT JOIN user_factors USING (user_id)
)"""


def json_objects(table: str) -> str:
    """Return a subquery that adds ``object``: the line if it is a JSON object, otherwise null."""
    return f"""(
    SELECT *, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS object
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS valid FROM {table})
)"""


def json_string(key: str) -> str:
    """Return SQL that extracts a top-level field of ``object``, or null if it is not a string."""
    return f"CASE WHEN json_type(object, '$.{key}') = 'VARCHAR' THEN object ->> '$.{key}' END"


PARSED_REVIEW_LINES = rf"""
review_fields AS (
    SELECT line_id, line, object,
           {json_string("review_id")} AS review_id,
           {json_string("user_id")} AS user_id,
           {json_string("business_id")} AS business_id,
           CASE WHEN json_type(object, '$.stars') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN try_cast(object ->> '$.stars' AS DOUBLE) END AS stars,
           {json_string("date")} AS written
    FROM {json_objects("review_lines")}
),
parsed AS (
    SELECT line_id,
           CASE WHEN line IS NULL OR regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
                WHEN object IS NULL THEN 'malformed'
                WHEN review_id IS NULL OR user_id IS NULL OR business_id IS NULL THEN 'missing_id'
                WHEN stars IS NULL OR stars NOT BETWEEN 1 AND 5 THEN 'bad_stars'
                ELSE 'ok' END AS status,
           review_id, user_id, business_id, stars,
           CASE WHEN strftime(try_cast(written AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = written
                THEN try_cast(written AS TIMESTAMP) END AS reviewed_at
    FROM review_fields
)"""
