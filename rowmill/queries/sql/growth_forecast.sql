-- Each target's least-squares line of size over UTC load days.
WITH daily AS (
    SELECT target_id, make_timestamp(epoch_us(op_time))::DATE AS day, count(*) AS n
    FROM target_rows WHERE op_time IS NOT NULL
    GROUP BY ALL
),
points AS (
    SELECT target_id, day - min(day) OVER so_far AS x, sum(n) OVER so_far AS y
    FROM daily
    WINDOW so_far AS (PARTITION BY target_id ORDER BY day)
)
SELECT target_id, count(*) AS load_days, regr_slope(y, x) AS rows_per_day,
       regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 30) AS forecast_rows
FROM points
GROUP BY target_id
HAVING count(*) > 1
