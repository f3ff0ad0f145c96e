-- The chi-square per batch size. A value never drawn adds its expected count.
WITH sized AS (
    SELECT l.*, (
        SELECT arg_min(r.num_rows, r.run_id) FROM load_runs r
        WHERE r.op_time = l.op_time AND l.id >= r.start_id AND l.id < r.start_id + r.num_rows
    ) AS n
    FROM loaded_rows l
),
counted AS (
    SELECT n, if(randomised::DOUBLE BETWEEN 0 AND n - 1 AND randomised % 1 = 0, randomised, NULL)
               AS value,
           count(*) AS observed
    FROM sized WHERE n >= 2
    GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(sum(observed) FILTER (value IS NOT NULL) OVER (PARTITION BY n), 0) AS valid,
           CASE WHEN value = 0 THEN 2 WHEN value > 0 THEN 1 END * valid / (n + 1.0) AS expected
    FROM counted
)
SELECT n AS batch_size, valid::BIGINT AS valid_rows,
       (sum(observed) - valid)::BIGINT AS invalid_rows,
       coalesce(sum(observed) FILTER (value = 0), 0)::BIGINT AS zero_rows,
       sum(pow(observed - expected, 2) / expected) + (valid - sum(expected)) AS chi_square
FROM compared
GROUP BY n, valid
