-- Batches of n rows, the last one cut so that the goal is met exactly.
WITH target AS (
    SELECT count(*) AS stored, coalesce(max(id), 0) AS top,
           100 + count(*) // 8 AS n, 350 + count(*) // 3 AS wanted
    FROM loaded_rows
),
batches AS (SELECT *, unnest(range(0, wanted, n)) AS done FROM target)
SELECT (done // n + 1)::INT AS round_no,
       top + 1 + done AS start_id,
       least(n, wanted - done) AS rows_written,
       stored + least(done + n, wanted) AS rows_after,
       true AS tallied
FROM batches
