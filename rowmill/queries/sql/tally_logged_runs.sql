-- The row-count tally of every logged run.
SELECT run_id, rows_after - rows_before - num_rows AS delta,
       CASE sign(delta) WHEN 0 THEN 'tallied' WHEN 1 THEN 'surplus' WHEN -1 THEN 'short'
            ELSE 'unknown' END AS verdict
FROM load_runs
