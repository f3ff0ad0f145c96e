-- Runs per day. A clock text is valid if formatting the time it names gives the text back.
WITH parsed AS (
    SELECT *, try_strptime(started_text[:19], '%d/%m/%Y %H:%M:%S') AS s,
           try_strptime(finished_text[:19], '%d/%m/%Y %H:%M:%S') AS f
    FROM load_runs
),
clocked AS (
    SELECT *,
           if(strftime(s, '%d/%m/%Y %H:%M:%S.%S') = started_text AND year(s) > 0, s, NULL) AS began,
           if(strftime(f, '%d/%m/%Y %H:%M:%S.%S') = finished_text, f, NULL) AS ended,
           if(ended >= began, date_diff('second', began, ended), NULL) AS seconds
    FROM parsed
)
SELECT began::DATE AS run_day,
       count(*) AS runs,
       count(*) FILTER (finished_text IS NULL) AS stopped_runs,
       count(seconds) AS timed_runs,
       coalesce(sum(seconds), 0)::BIGINT AS wall_seconds,
       coalesce(sum(num_rows) FILTER (seconds >= 0 AND num_rows > 0), 0)::BIGINT AS timed_rows,
       max(seconds) AS longest_seconds,
       timed_rows / nullif(wall_seconds, 0) AS rows_per_second
FROM clocked
GROUP BY run_day
