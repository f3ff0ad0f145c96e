-- The pairs of runs whose claims share ids.
WITH claims AS (
    SELECT run_id, start_id AS low, start_id + num_rows - 1 AS high, finished_text
    FROM load_runs WHERE num_rows > 0
)
SELECT a.run_id AS run_a, b.run_id AS run_b,
       greatest(a.low, b.low) AS first_id, least(a.high, b.high) AS last_id,
       last_id - first_id + 1 AS shared_ids,
       a.finished_text IS NOT NULL AND b.finished_text IS NOT NULL AS both_finished
FROM claims a JOIN claims b ON a.low <= b.high AND b.low <= a.high AND a.run_id < b.run_id
