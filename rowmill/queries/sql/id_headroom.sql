-- How far each loadable target will be from the 32-bit limits after its queue.
WITH states AS (
    SELECT t.target_id, count(r.target_id) AS row_count, max(r.id) AS max_id
    FROM target_tables t LEFT JOIN target_rows r ON r.target_id = t.target_id
    GROUP BY t.target_id
),
targets AS (
    SELECT target_id, coalesce(max_id, 0) AS top_id
    FROM states WHERE row_count = 0 OR max_id IS NOT NULL
),
queue AS (
    SELECT *, sum(num_rows) OVER (
        PARTITION BY target_id ORDER BY requested_at NULLS LAST, request_id
    ) AS total
    FROM (SELECT DISTINCT * FROM load_requests WHERE num_rows > 0)
)
SELECT target_id, top_id,
       coalesce(sum(num_rows), 0)::BIGINT AS queued_rows,
       2147483647 - top_id - queued_rows AS ids_left,
       arg_min(request_id, total) FILTER (top_id + total > 2147483647) AS first_overflow_request,
       top_id + queued_rows > 16777217 AS floats_inexact
FROM targets LEFT JOIN queue USING (target_id)
GROUP BY target_id, top_id
