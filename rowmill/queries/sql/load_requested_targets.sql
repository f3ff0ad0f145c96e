-- Each catalogued target before and after its queue has run.
WITH states AS (
    SELECT t.target_id, count(r.target_id) AS row_count, max(r.id) AS max_id
    FROM target_tables t LEFT JOIN target_rows r ON r.target_id = t.target_id
    GROUP BY t.target_id
),
asked AS (
    SELECT target_id, count(*) FILTER (num_rows > 0) AS loads,
           sum(num_rows) FILTER (num_rows > 0) AS positive_rows, sum(num_rows) AS all_rows
    FROM (SELECT DISTINCT * FROM load_requests)
    GROUP BY target_id
)
SELECT target_id,
       row_count > 0 AND max_id IS NULL AS blocked,
       if(blocked, 0, coalesce(loads, 0)) AS loads_done,
       row_count AS rows_before,
       if(blocked, 0, coalesce(positive_rows, 0))::BIGINT AS rows_written,
       row_count + rows_written AS rows_after,
       if(rows_written = 0, max_id, coalesce(max_id, 0) + rows_written) AS max_id_after,
       rows_written = coalesce(all_rows, 0) AS tallied
FROM states LEFT JOIN asked USING (target_id)
