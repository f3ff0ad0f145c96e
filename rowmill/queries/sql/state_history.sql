-- The target's state as of every op_time.
WITH loads AS (
    SELECT op_time, count(*) AS rows_added, max(id) AS top,
           count(DISTINCT id) FILTER (op_time = first_time) AS new_ids
    FROM (SELECT id, op_time, min(op_time) OVER (PARTITION BY id) AS first_time FROM loaded_rows)
    GROUP BY op_time
)
SELECT op_time, rows_added, new_ids,
       (sum(rows_added) OVER so_far)::BIGINT AS total_rows,
       (sum(new_ids) OVER so_far)::BIGINT AS total_ids,
       max(top) OVER so_far AS max_id
FROM loads
WINDOW so_far AS (ORDER BY op_time)
