-- The first sent row of every id that is not stored.
SELECT * EXCLUDE (arrived_at)
FROM sent_rows ANTI JOIN loaded_rows USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY send_id) = 1
