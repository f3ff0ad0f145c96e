-- Every run against the rows that it covers.
SELECT r.run_id,
       greatest(r.num_rows, 0)::BIGINT AS rows_expected,
       count(l.id) AS rows_found,
       rows_expected - count(DISTINCT l.id) AS ids_missing,
       rows_found - count(DISTINCT l.id) AS extra_rows,
       rows_found = rows_expected AS counts_tally,
       ids_missing = 0 AND extra_rows = 0 AS intact
FROM load_runs r
LEFT JOIN loaded_rows l
    ON r.op_time = l.op_time AND l.id >= r.start_id AND l.id < r.start_id + r.num_rows
GROUP BY r.run_id, r.num_rows
