-- Nulls, repeats and gaps among the ids of every target.
WITH stepped AS (
    SELECT target_id, id,
           greatest(id - lag(id) OVER (PARTITION BY target_id ORDER BY id) - 1, 0) AS gap
    FROM target_rows
)
SELECT target_id,
       target_id IN (SELECT target_id FROM target_tables) AS catalogued,
       count(*) AS row_count,
       count(*) - count(id) AS null_ids,
       count(id) - count(DISTINCT id) AS repeated_rows,
       count(*) FILTER (gap > 0) AS gap_count,
       sum(gap)::BIGINT AS missing_ids,
       max(gap) AS longest_gap,
       min(id) AS min_id,
       count(DISTINCT id) = count(*) AND min(id) = 1 AND max(id) = count(*) AS intact
FROM stepped
GROUP BY target_id
