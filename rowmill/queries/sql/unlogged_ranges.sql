-- The rows that no run covers, as stretches of ids per op_time.
WITH uncovered AS (
    SELECT op_time, id, id - dense_rank() OVER (PARTITION BY op_time ORDER BY id) AS stretch
    FROM loaded_rows l
    WHERE NOT EXISTS (
        SELECT 1 FROM load_runs r
        WHERE r.op_time = l.op_time AND l.id >= r.start_id AND l.id < r.start_id + r.num_rows
    )
)
SELECT op_time, min(id) AS first_id, max(id) AS last_id, count(*) AS row_count
FROM uncovered
GROUP BY op_time, stretch
