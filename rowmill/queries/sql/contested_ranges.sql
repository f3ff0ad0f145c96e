-- The stretches of ids that two or more runs claimed, cut wherever the number of claims changes.
WITH claims AS (
    SELECT start_id, start_id + num_rows AS end_id
    FROM load_runs
    WHERE start_id IS NOT NULL AND num_rows > 0
), depths AS (
    SELECT id, (SELECT count(*) FROM claims WHERE start_id <= id AND id < end_id) AS claiming_runs
    FROM (SELECT start_id AS id FROM claims UNION SELECT end_id FROM claims)
), changes AS (
    SELECT * FROM depths
    QUALIFY claiming_runs IS DISTINCT FROM lag(claiming_runs) OVER (ORDER BY id)
)
SELECT id AS first_id, lead(id) OVER (ORDER BY id) - 1 AS last_id, claiming_runs
FROM changes
QUALIFY claiming_runs > 1
