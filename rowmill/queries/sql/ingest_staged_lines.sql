-- The verdict on every staged line, with the typed values of the valid ones.
WITH split AS (
    SELECT line_id, list_transform(string_split(raw_line, ','), lambda x: nullif(x, '')) AS f
    FROM staged_lines
),
judged AS (
    SELECT line_id, f,
           CASE WHEN len(f) IS DISTINCT FROM 7 THEN 'field_count'
                WHEN f[1] IS NULL THEN 'id_missing'
                WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') THEN 'id_malformed'
                WHEN try_cast(f[1] AS INT) IS NULL THEN 'id_overflow'
                WHEN len(list_filter(f[2:4], lambda x: x IS NOT NULL AND NOT (
                    regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                    AND coalesce(isfinite(try_cast(x AS FLOAT)), false)
                ))) > 0 THEN 'float_malformed'
                ELSE 'ok' END AS verdict
    FROM split
)
SELECT line_id, verdict, v[1]::INT AS id,
       v[2]::FLOAT AS clustered, v[3]::FLOAT AS scattered, v[4]::FLOAT AS randomised,
       v[5] AS random_string, v[6] AS small_vc, v[7] AS padding
FROM (SELECT *, if(verdict = 'ok', f, NULL) AS v FROM judged)
