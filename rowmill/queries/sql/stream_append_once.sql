-- Each distinct sent row that the target lacks.
SELECT * EXCLUDE (send_id, arrived_at) FROM sent_rows
EXCEPT
SELECT * FROM loaded_rows
