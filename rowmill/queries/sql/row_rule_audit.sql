-- The rows that break each rule of the synthetic columns.
WITH sized AS (
    SELECT l.*, (
        SELECT arg_min(r.num_rows, r.run_id) FROM load_runs r
        WHERE r.op_time = l.op_time AND l.id >= r.start_id AND l.id < r.start_id + r.num_rows
    ) AS n
    FROM loaded_rows l
),
expected AS (SELECT *, (id - 1) / n AS c, abs(id - 1 % n)::DOUBLE AS s FROM sized),
checks AS (
    SELECT id, op_time,
           unnest(['clustered', 'scattered', 'randomised', 'random_string', 'small_vc', 'padding'])
               AS column_name,
           unnest([
               n IS NULL OR abs(clustered::DOUBLE - c) <= abs(c) * 1e-6,
               n IS NULL OR abs(scattered::DOUBLE - s) <= s * 1e-6,
               n IS NULL OR randomised::DOUBLE BETWEEN 0 AND n - 1 AND randomised % 1 = 0,
               regexp_full_match(random_string, '[a-zA-Z]{50}'),
               small_vc = repeat(' ', greatest(0, 49 - id)) || id,
               padding = repeat('x', 50)
           ]) AS holds
    FROM expected
)
SELECT id, op_time, column_name, count(*) AS bad_rows
FROM checks
WHERE holds IS NOT TRUE
GROUP BY ALL
