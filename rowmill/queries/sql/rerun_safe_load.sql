-- Four attempts under two tokens: each token's batch lands once.
WITH target AS (
    SELECT count(*) AS stored, max(id) AS max_id, coalesce(max(id), 0) AS top,
           1000 + count(*) // 10 AS n
    FROM loaded_rows
),
attempts (attempt, earlier_tokens, appends, landed) AS (
    VALUES (1, 0, 0, 0), (2, 0, 1, 1), (3, 0, 0, 1), (4, 1, 1, 2)
)
SELECT attempt,
       (SELECT top + 1 + earlier_tokens * n FROM target) AS start_id,
       (SELECT appends * n FROM target) AS rows_added,
       (SELECT stored + landed * n FROM target) AS rows_after,
       (SELECT if(landed = 0, max_id, top + landed * n) FROM target) AS max_id_after
FROM attempts
