-- Every stored row and every sent row, each as often as it occurs.
SELECT * FROM loaded_rows
UNION ALL
SELECT * EXCLUDE (send_id, arrived_at) FROM sent_rows
