-- The first row of every id, with the number of its other rows.
SELECT *, count(*) OVER (PARTITION BY id) - 1 AS rows_removed
FROM loaded_rows
QUALIFY
    row_number() OVER (
        PARTITION BY id
        ORDER BY op_time NULLS LAST, clustered NULLS LAST, scattered NULLS LAST,
            randomised NULLS LAST, random_string NULLS LAST, small_vc NULLS LAST,
            padding NULLS LAST, op_type NULLS LAST
    ) = 1
