-- Pearson's and Spearman's correlation of id with each float column.
WITH pairs AS (
    SELECT id, unnest(['clustered', 'scattered', 'randomised']) AS column_name,
           unnest([clustered, scattered, randomised])::DOUBLE AS value
    FROM loaded_rows
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY column_name ORDER BY id)
               + (count(*) OVER (PARTITION BY column_name, id) - 1) / 2 AS id_rank,
           rank() OVER (PARTITION BY column_name ORDER BY value)
               + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS value_rank
    FROM pairs WHERE isfinite(value)
),
names (column_name) AS (SELECT unnest(['clustered', 'scattered', 'randomised']))
SELECT column_name, count(id) AS pair_count,
       if(min(id) < max(id) AND min(value) < max(value), corr(id, value), NULL) AS pearson,
       if(pearson IS NOT NULL, corr(id_rank, value_rank), NULL) AS spearman
FROM names LEFT JOIN ranked USING (column_name)
GROUP BY column_name
