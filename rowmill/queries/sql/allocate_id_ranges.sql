-- A verdict for every distinct request, and consecutive id ranges for those that are served.
WITH states AS (
    SELECT t.target_id, count(r.target_id) AS row_count, max(r.id) AS max_id
    FROM target_tables t LEFT JOIN target_rows r ON r.target_id = t.target_id
    GROUP BY t.target_id
),
judged AS (
    SELECT q.*, coalesce(max_id, 0) AS top,
           CASE WHEN row_count IS NULL THEN 'no_target'
                WHEN row_count > 0 AND max_id IS NULL THEN 'no_ids'
                WHEN num_rows IS NULL THEN 'no_size'
                WHEN num_rows <= 0 THEN 'nothing'
                ELSE 'allocated' END AS verdict
    FROM (SELECT DISTINCT * FROM load_requests) q LEFT JOIN states USING (target_id)
),
ended AS (
    SELECT *, if(verdict = 'allocated', top + 1 + sum(num_rows) OVER (
        PARTITION BY target_id, verdict ORDER BY requested_at NULLS LAST, request_id
    ), NULL)::BIGINT AS end_id
    FROM judged
)
SELECT request_id, target_id, verdict, end_id - num_rows AS start_id, end_id FROM ended
