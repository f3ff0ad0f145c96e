-- The claims that are not the first on their id, numbered on from the highest id.
WITH moving AS (
    SELECT id, op_time, count(*) AS row_count
    FROM loaded_rows
    GROUP BY id, op_time
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY op_time) > 1
)
SELECT id AS old_id, op_time,
       (SELECT max(id) FROM loaded_rows) + row_number() OVER (ORDER BY op_time, id) AS new_id,
       row_count
FROM moving
