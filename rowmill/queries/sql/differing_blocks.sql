-- The blocks of 100 ids in which a rollback changes how often some row is stored.
WITH both_sides AS (
    SELECT *, 1 AS ours, 0 AS theirs FROM loaded_rows
    UNION ALL
    SELECT *, 0, 1 FROM loaded_rows AS stored
    WHERE (SELECT bool_and(finished_text IS NULL) FROM load_runs AS run
           WHERE run.op_time = stored.op_time AND id >= start_id AND id < start_id + num_rows
          ) IS NOT TRUE
),
versions AS (
    SELECT id, sum(ours) AS ours, sum(theirs) AS theirs
    FROM both_sides
    GROUP BY id, clustered, scattered, randomised, random_string, small_vc, padding,
             op_type, op_time
)
SELECT (id - (id % 100 + 100) % 100) // 100 AS block_no,
       CASE WHEN sum(ours) = 0 OR sum(theirs) = 0 THEN 'one_sided'
            WHEN count(DISTINCT id) FILTER (ours > 0) <> count(DISTINCT id) FILTER (theirs > 0)
                THEN 'id_count'
            WHEN sum(ours) <> sum(theirs) THEN 'row_count'
            ELSE 'contents' END AS difference,
       sum(ours)::BIGINT AS our_rows, sum(theirs)::BIGINT AS their_rows
FROM versions
GROUP BY block_no
HAVING bool_or(ours <> theirs)
