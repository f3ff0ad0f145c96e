-- The state of every catalogued target.
WITH states AS (
    SELECT t.target_id, count(r.target_id) AS row_count, max(r.id) AS max_id
    FROM target_tables t LEFT JOIN target_rows r ON r.target_id = t.target_id
    GROUP BY t.target_id
)
SELECT target_id, dataset_name, table_name, row_count, max_id,
       CASE WHEN row_count = 0 THEN 'empty' WHEN max_id IS NULL THEN 'no_ids'
            ELSE 'ready' END AS readiness,
       if(row_count = 0, 1, max_id + 1) AS next_id
FROM target_tables JOIN states USING (target_id)
