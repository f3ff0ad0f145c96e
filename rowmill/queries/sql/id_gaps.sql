-- The stretches of absent ids from 1 to the highest.
SELECT previous + 1 AS first_id, id - 1 AS last_id, id - previous - 1 AS missing_ids
FROM (SELECT id, lag(id, 1, 0) OVER (ORDER BY id) AS previous FROM loaded_rows WHERE id >= 1)
WHERE id - previous > 1
