-- Compare every distinct value of a float column with the range of every block of 1,000 ids.
WITH names(column_name) AS (VALUES ('clustered'), ('scattered'), ('randomised')),
held AS (
    SELECT DISTINCT column_name, (id - (id % 1000 + 1000) % 1000) // 1000 AS block, value
    FROM (SELECT id, clustered, scattered, randomised FROM loaded_rows)
    UNPIVOT (value FOR column_name IN (clustered, scattered, randomised))
    WHERE isfinite(value)
),
blocks AS (SELECT column_name, block, min(value) AS low, max(value) AS high FROM held GROUP BY ALL),
lookups AS (
    SELECT column_name, value, needs, count(*) AS reads
    FROM (SELECT column_name, value, count(*) AS needs FROM held GROUP BY ALL)
    JOIN blocks USING (column_name)
    WHERE value BETWEEN low AND high
    GROUP BY ALL
),
sizes AS (SELECT column_name, count(*) AS size FROM blocks GROUP BY ALL)
SELECT column_name, coalesce(max(size), 0) AS block_count, count(value) AS lookup_count,
       coalesce(sum(reads), 0)::BIGINT AS blocks_read,
       coalesce(sum(needs), 0)::BIGINT AS blocks_needed, coalesce(max(reads), 0) AS worst_read,
       sum(reads) / (count(value) * max(size)) AS read_share
FROM names LEFT JOIN sizes USING (column_name) LEFT JOIN lookups USING (column_name)
GROUP BY column_name
