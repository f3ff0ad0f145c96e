-- The target after the sent rows have been merged in by id.
WITH candidates AS (
    SELECT * EXCLUDE (send_id, arrived_at) FROM sent_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY op_time DESC, send_id DESC) = 1
),
taken AS (
    SELECT * FROM candidates c
    WHERE NOT EXISTS (SELECT 1 FROM loaded_rows l WHERE l.id = c.id AND l.op_time >= c.op_time)
)
SELECT *, 'kept' AS origin FROM loaded_rows ANTI JOIN taken USING (id)
UNION ALL
SELECT *, if(id IN (SELECT id FROM loaded_rows), 'replaced', 'inserted') FROM taken
