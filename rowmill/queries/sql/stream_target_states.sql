-- The state of every target once all rows have landed.
SELECT target_id, count(*) AS row_count, max(id) AS max_id, max(id) + 1 AS next_id,
       max(op_time) AS last_op_time
FROM target_rows
GROUP BY target_id
