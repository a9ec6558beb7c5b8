"""DuckDB reference queries for the loading jobs."""

from starweave.plans.shared_sql import (
    PARSED_REVIEW_LINES,
    RATINGS,
    json_objects,
    json_string,
)

REVIEW_LINE_STATUSES = f"WITH {PARSED_REVIEW_LINES} SELECT * FROM parsed"

CURRENT_USER_RECORDS = f"""
WITH records AS (
    SELECT {json_string("user_id")} AS user_id, {json_string("name")} AS name, line_id
    FROM {json_objects("reviewer_lines")}
)
SELECT *, count(*) OVER (PARTITION BY user_id) AS n_records
FROM records WHERE user_id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
"""

CURRENT_BUSINESS_RECORDS = f"""
WITH records AS (
    SELECT {json_string("business_id")} AS business_id,
           {json_string("name")} AS name,
           {json_string("city")} AS city,
           {json_string("categories")} AS categories,
           CASE WHEN json_type(object, '$.is_open') IN ('UBIGINT', 'BIGINT')
                THEN try_cast(object ->> '$.is_open' AS INT) END AS is_open,
           line_id
    FROM {json_objects("business_lines")}
)
SELECT *, count(*) OVER (PARTITION BY business_id) AS n_records
FROM records WHERE business_id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY business_id)
"""

EXPORT_FIELDS = f"""
WITH RECURSIVE
objects AS (
    SELECT 'review_lines' AS source, object FROM {json_objects("review_lines")}
    UNION ALL SELECT 'reviewer_lines', object FROM {json_objects("reviewer_lines")}
    UNION ALL SELECT 'business_lines', object FROM {json_objects("business_lines")}
),
fields(source, path, value) AS (
    SELECT source, NULL::VARCHAR, object::JSON FROM objects
    UNION ALL
    SELECT source, concat_ws('.', path, entry.key), entry.value
    FROM (
        SELECT source, path, unnest(map_entries(value::MAP(VARCHAR, JSON))) AS entry
        FROM fields WHERE json_type(value) = 'OBJECT'
    )
),
kinds AS (SELECT source, path, nullif(json_type(value), 'NULL') AS kind FROM fields)
SELECT source, path,
       CASE WHEN bool_and(kind IN ('UBIGINT', 'BIGINT')) THEN 'integer'
            WHEN bool_and(kind IN ('UBIGINT', 'BIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            ELSE 'string' END AS data_type,
       count(kind) AS n_values
FROM kinds WHERE path IS NOT NULL GROUP BY source, path
"""

REVIEW_CHECKS = f"""
WITH {RATINGS}
SELECT 'total' AS check_name, count(*) AS n_rows FROM reviews
UNION ALL SELECT 'null_user', count(*) FROM reviews WHERE user_id IS NULL
UNION ALL SELECT 'null_business', count(*) FROM reviews WHERE business_id IS NULL
UNION ALL SELECT 'bad_stars', count(*) FROM reviews
    WHERE stars IS NULL OR isnan(stars) OR stars NOT BETWEEN 1 AND 5
UNION ALL SELECT 'usable', count(*) FROM ratings
UNION ALL SELECT 'copies', count(*) - count(DISTINCT review_id) FROM reviews
UNION ALL SELECT 'repeat_reviews',
    count(DISTINCT review_id) - count(DISTINCT (user_id, business_id)) FROM ratings
UNION ALL SELECT 'unknown_user', count(*) FROM ratings ANTI JOIN reviewers USING (user_id)
UNION ALL SELECT 'unknown_business', count(*) FROM ratings ANTI JOIN businesses USING (business_id)
"""

MERGED_RATINGS = f"""
WITH {RATINGS}, {PARSED_REVIEW_LINES},
old AS (SELECT DISTINCT review_id, user_id, business_id, stars FROM ratings),
new AS (
    SELECT * FROM parsed WHERE status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY review_id)
)
SELECT review_id,
       coalesce(new.user_id, old.user_id) AS user_id,
       coalesce(new.business_id, old.business_id) AS business_id,
       coalesce(new.stars, old.stars) AS stars,
       CASE WHEN old.stars IS NULL THEN 'inserted'
            WHEN new.stars IS NULL THEN 'kept'
            WHEN new.user_id = old.user_id AND new.business_id = old.business_id
                 AND new.stars = old.stars THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM old FULL JOIN new USING (review_id)
"""
