-- At each start and each midnight, count the busy runs and executors; take each day's peak.
WITH parsed AS (
    SELECT *, try_strptime(started_text[:19], '%d/%m/%Y %H:%M:%S') AS began,
           try_strptime(finished_text[:19], '%d/%m/%Y %H:%M:%S') AS ended
    FROM load_runs
),
spans AS (
    SELECT run_id, began, ended, greatest(executors, 0) AS executors
    FROM parsed
    WHERE strftime(began, '%d/%m/%Y %H:%M:%S.%S') = started_text AND year(began) > 0
      AND strftime(ended, '%d/%m/%Y %H:%M:%S.%S') = finished_text AND ended > began
),
moments AS (
    SELECT began AS moment FROM spans
    UNION
    SELECT unnest(range(began::DATE + INTERVAL 1 DAY, ended, INTERVAL 1 DAY)) FROM spans
),
busy AS (
    SELECT moment, count(*) FILTER (began = moment) AS starts, count(*) AS runs,
           sum(executors) AS executors
    FROM moments JOIN spans ON began <= moment AND moment < ended
    GROUP BY moment
)
SELECT moment::DATE AS run_day, sum(starts)::BIGINT AS runs_started, max(runs) AS peak_runs,
       max(executors)::BIGINT AS peak_executors
FROM busy
GROUP BY run_day
