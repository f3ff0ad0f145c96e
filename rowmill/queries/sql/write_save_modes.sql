-- What each save mode leaves in an existing and in a missing target.
WITH cases AS (
    SELECT save_mode, unnest([true, false]) AS target_existed
    FROM (VALUES ('append'), ('overwrite'), ('ignore'), ('errorifexists')) modes (save_mode)
),
effects AS (
    SELECT *, target_existed AND save_mode <> 'overwrite' AS keeps_old,
           NOT target_existed OR save_mode IN ('append', 'overwrite') AS stores_new
    FROM cases
),
parts AS (
    SELECT true AS is_old, count(*) AS n, max(id) AS top FROM loaded_rows
    UNION ALL
    SELECT false, count(*), max(id) FROM sent_rows
)
SELECT save_mode, target_existed,
       CASE WHEN stores_new THEN 'written' WHEN save_mode = 'ignore' THEN 'skipped'
            ELSE 'refused' END AS outcome,
       sum(n)::BIGINT AS rows_after, max(top) AS max_id_after
FROM effects JOIN parts ON if(is_old, keeps_old, stores_new)
GROUP BY ALL
