-- The target without the rows that only stopped runs cover.
SELECT * FROM loaded_rows l
WHERE (
    SELECT bool_and(r.finished_text IS NULL) FROM load_runs r
    WHERE r.op_time = l.op_time AND l.id >= r.start_id AND l.id < r.start_id + r.num_rows
) IS NOT TRUE
