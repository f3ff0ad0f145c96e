-- The targets whose distinct ids are not 1, 2, 3 and so on, and what renumbering them changes.
WITH places AS (
    SELECT target_id, id, row_number() OVER (PARTITION BY target_id ORDER BY id) AS new_id
    FROM (SELECT DISTINCT target_id, id FROM target_rows WHERE id IS NOT NULL)
)
SELECT target_id, min(id) AS min_id_before, max(id) AS max_id_before, max(new_id) AS max_id_after
FROM places
GROUP BY target_id
HAVING bool_or(id != new_id)
