-- The delivered rows and ids of every run once all rows have arrived.
SELECT r.run_id, count(*) AS rows_seen, count(DISTINCT s.id) AS ids_seen,
       r.num_rows - ids_seen AS ids_awaited, max(s.arrived_at) AS last_arrived_at
FROM load_runs r
JOIN sent_rows s ON r.op_time = s.op_time AND s.id >= r.start_id AND s.id < r.start_id + r.num_rows
GROUP BY r.run_id, r.num_rows
