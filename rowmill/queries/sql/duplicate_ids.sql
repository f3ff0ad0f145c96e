-- The ids with two or more rows.
SELECT id, count(*) AS row_count,
       count(DISTINCT op_time) AS load_count,
       count(DISTINCT (clustered, scattered, randomised, random_string, small_vc, padding))
           AS version_count,
       min(op_time) AS first_op_time, max(op_time) AS last_op_time,
       if(load_count = 1, 'retry', 'race') AS cause
FROM loaded_rows
GROUP BY id
HAVING count(*) > 1
