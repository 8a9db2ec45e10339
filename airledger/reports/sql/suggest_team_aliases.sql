-- DuckDB's levenshtein counts bytes, so each close pair is first respelled with one ASCII character per letter.
-- uses: unmatched_team_names
WITH pairs AS (
    SELECT u.grp, u.name, a.target_name, lower(trim(u.name, ' ')) AS x, lower(trim(a.source_name, ' ')) AS y
    FROM unmatched_team_names u JOIN team_aliases a ON a.grp = u.grp AND a.target_name IS NOT NULL
    WHERE CASE WHEN abs(length(x) - length(y)) <= 2 THEN levenshtein(x, y) <= 8 END
), respelled AS (
    SELECT *, list_sort(list_distinct(string_split(x || y, ''))) AS letters,
        array_to_string([chr(list_position(letters, c)) FOR c IN string_split(x, '') IF c != ''], '') AS plain_x,
        array_to_string([chr(list_position(letters, c)) FOR c IN string_split(y, '') IF c != ''], '') AS plain_y
    FROM pairs
), distances AS (
    SELECT grp, name, target_name, min(levenshtein(coalesce(plain_x, ''), coalesce(plain_y, '')))::INTEGER AS distance
    FROM respelled GROUP BY ALL
)
SELECT grp, name, row_number() OVER (PARTITION BY grp, name ORDER BY distance, target_name)::INTEGER AS choice,
    target_name, distance
FROM distances WHERE distance <= 2
QUALIFY choice <= 3
