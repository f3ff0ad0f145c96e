-- Rows from before December 2024 move, unless they hold their target's highest id.
WITH judged AS (
    SELECT target_id, id, coalesce(op_time < TIMESTAMPTZ '2024-12-01 00:00:00+00', false) AS is_old,
           is_old AND NOT coalesce(id = max(id) OVER (PARTITION BY target_id), false) AS moves
    FROM target_rows
)
SELECT target_id, count(*) AS rows_before, count(*) FILTER (moves) AS rows_archived,
       count(*) FILTER (NOT moves) AS rows_after,
       count(*) FILTER (is_old AND NOT moves) AS old_rows_kept,
       min(id) FILTER (NOT moves) AS min_id_after, max(id) FILTER (NOT moves) AS max_id_after
FROM judged
GROUP BY target_id
