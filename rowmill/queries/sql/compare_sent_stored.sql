-- Every sent row against the stored rows with its id.
WITH matched AS (
    SELECT s.send_id, s.id,
           count(l.id) AS same_id,
           count(*) FILTER (l.op_time = s.op_time) AS same_load,
           count(*) FILTER (
               l.op_time = s.op_time AND l.op_type = s.op_type
               AND l.clustered IS NOT DISTINCT FROM s.clustered
               AND l.scattered IS NOT DISTINCT FROM s.scattered
               AND l.randomised IS NOT DISTINCT FROM s.randomised
               AND l.random_string IS NOT DISTINCT FROM s.random_string
               AND l.small_vc IS NOT DISTINCT FROM s.small_vc
               AND l.padding IS NOT DISTINCT FROM s.padding
           ) AS equal_rows
    FROM sent_rows s LEFT JOIN loaded_rows l ON l.id = s.id
    GROUP BY s.send_id, s.id
)
SELECT send_id, id,
       CASE WHEN equal_rows > 0 THEN 'stored' WHEN same_load > 0 THEN 'altered'
            WHEN same_id > 0 THEN 'other_load' ELSE 'absent' END AS verdict,
       equal_rows
FROM matched
