-- Row count, highest id and next free id.
SELECT count(*) AS row_count, max(id) AS max_id, if(count(*) = 0, 1, max(id) + 1) AS next_id
FROM loaded_rows
