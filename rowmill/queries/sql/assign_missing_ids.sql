-- The rows without an id, numbered on from the highest id of their target.
WITH topped AS (
    SELECT *, coalesce(max(id) OVER (PARTITION BY target_id), 0) AS top FROM target_rows
)
SELECT * EXCLUDE (top) REPLACE (
    top + row_number() OVER (
        PARTITION BY target_id
        ORDER BY op_time NULLS LAST, clustered NULLS LAST, scattered NULLS LAST,
            randomised NULLS LAST, random_string NULLS LAST, small_vc NULLS LAST,
            padding NULLS LAST, op_type NULLS LAST
    ) AS id
)
FROM topped
WHERE topped.id IS NULL
