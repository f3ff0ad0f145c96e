-- The loads connected through shared ids, by following every chain.
WITH RECURSIVE claims AS (SELECT DISTINCT id, op_time FROM loaded_rows),
links AS (
    SELECT DISTINCT a.op_time AS here, b.op_time AS there
    FROM claims a JOIN claims b ON a.id = b.id AND a.op_time <> b.op_time
),
reached (op_time, other) AS (
    SELECT here, here FROM links
    UNION
    SELECT op_time, there FROM reached JOIN links ON here = other
),
members AS (SELECT op_time, min(other) AS group_op_time FROM reached GROUP BY op_time),
sizes AS (SELECT op_time, count(*) AS n FROM loaded_rows GROUP BY op_time)
SELECT op_time, group_op_time,
       count(*) OVER same_group AS group_loads,
       (sum(n) OVER same_group)::BIGINT AS group_rows
FROM members JOIN sizes USING (op_time)
WINDOW same_group AS (PARTITION BY group_op_time)
