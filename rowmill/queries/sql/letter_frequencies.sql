-- How often each letter is at each position of the distinct well-formed strings.
WITH strings AS (
    SELECT DISTINCT random_string FROM loaded_rows
    WHERE regexp_full_match(random_string, '[a-zA-Z]{50}')
),
seen AS (
    SELECT letter_pos, random_string[letter_pos] AS letter, count(*) AS times
    FROM (SELECT random_string, unnest(range(1, 51)) AS letter_pos FROM strings)
    GROUP BY ALL
),
grid AS (
    SELECT letter_pos, (SELECT count(*) FROM strings) AS n,
           unnest(string_split('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))
               AS letter
    FROM range(1, 51) positions (letter_pos)
)
SELECT letter_pos::INT AS letter_pos, letter, coalesce(times, 0) AS observed,
       (52 * observed - n) / sqrt(51 * nullif(n, 0)) AS z_score
FROM grid LEFT JOIN seen USING (letter_pos, letter)
