-- The random strings held by two or more ids.
SELECT random_string, count(DISTINCT id) AS id_count, count(*) AS row_count,
       min(id) AS min_id, max(id) AS max_id
FROM loaded_rows
WHERE random_string IS NOT NULL
GROUP BY random_string
HAVING id_count > 1
