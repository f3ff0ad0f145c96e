-- The profile of the six synthetic columns. Equal values share a rank.
WITH cells (column_name, value_rank, is_null, measure) AS (
    SELECT 'clustered', dense_rank() OVER (ORDER BY clustered), clustered IS NULL,
           if(isfinite(clustered), clustered::DOUBLE, NULL)
    FROM loaded_rows
    UNION ALL
    SELECT 'scattered', dense_rank() OVER (ORDER BY scattered), scattered IS NULL,
           if(isfinite(scattered), scattered::DOUBLE, NULL)
    FROM loaded_rows
    UNION ALL
    SELECT 'randomised', dense_rank() OVER (ORDER BY randomised), randomised IS NULL,
           if(isfinite(randomised), randomised::DOUBLE, NULL)
    FROM loaded_rows
    UNION ALL
    SELECT 'random_string', dense_rank() OVER (ORDER BY random_string), random_string IS NULL,
           length(random_string)
    FROM loaded_rows
    UNION ALL
    SELECT 'small_vc', dense_rank() OVER (ORDER BY small_vc), small_vc IS NULL,
           length(small_vc)
    FROM loaded_rows
    UNION ALL
    SELECT 'padding', dense_rank() OVER (ORDER BY padding), padding IS NULL,
           length(padding)
    FROM loaded_rows
),
names (column_name) AS (
    SELECT unnest(['clustered', 'scattered', 'randomised', 'random_string', 'small_vc', 'padding'])
)
SELECT column_name, count(*) FILTER (is_null) AS null_count,
       count(DISTINCT value_rank) FILTER (NOT is_null) AS distinct_count,
       min(measure) AS min_measure, max(measure) AS max_measure, avg(measure) AS mean_measure
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
