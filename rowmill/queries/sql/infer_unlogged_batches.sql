-- Cut each load's unlogged ids into series of one attested size, and each series into batches.
WITH unlogged AS (
    SELECT op_time, id,
           CASE WHEN n BETWEEN 1 AND 2147483647
                     AND abs(clustered - (id - 1) / n) <= abs((id - 1) / n) * 1e-6
                     AND abs(scattered - abs(id - 1 % n)) <= abs(id - 1 % n) * 1e-6
                     AND randomised >= 0 AND randomised < n AND randomised = round(randomised)
                THEN n::BIGINT END AS size
    FROM (SELECT *, round((id - 1) / nullif(clustered::DOUBLE, 0)) AS n FROM loaded_rows) AS stored
    WHERE NOT EXISTS (
        SELECT 1 FROM load_runs AS run
        WHERE run.op_time = stored.op_time AND id >= start_id AND id < start_id + num_rows
    )
), ids AS (
    SELECT op_time, id,
           (SELECT max(start_id) FROM load_runs AS run
            WHERE run.op_time = here.op_time AND num_rows > 0 AND start_id < id) AS region,
           (SELECT max(a.size) FROM unlogged a
            LEFT JOIN unlogged b ON (b.op_time, b.id) = (a.op_time, a.id + 1) AND b.size = a.size
            WHERE a.op_time = here.op_time AND a.id = here.id
              AND (b.id IS NOT NULL OR a.size = 1)) AS firm
    FROM (SELECT DISTINCT op_time, id FROM unlogged) AS here
), beginnings AS (
    SELECT op_time, id AS series FROM ids
    WINDOW by_id AS (PARTITION BY op_time, region ORDER BY id)
    QUALIFY row_number() OVER by_id = 1 OR firm <> lag(firm IGNORE NULLS) OVER by_id
), in_series AS (
    SELECT u.*, series
    FROM unlogged u ASOF JOIN beginnings b ON u.op_time = b.op_time AND u.id >= b.series
), sizes AS (
    SELECT op_time, series,
           coalesce(first(size ORDER BY votes DESC, size DESC) FILTER (size IS NOT NULL),
                    max(last_id) - series + 1) AS batch_size
    FROM (SELECT op_time, series, size, count(*) AS votes, max(id) AS last_id
          FROM in_series GROUP BY ALL)
    GROUP BY op_time, series
)
SELECT op_time, id - (id - series) % batch_size AS start_id, batch_size, count(*) AS row_count,
       count(*) FILTER (size = batch_size) AS agreeing_rows
FROM in_series JOIN sizes USING (op_time, series)
GROUP BY ALL
