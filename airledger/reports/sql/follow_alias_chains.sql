WITH RECURSIVE named AS (
    SELECT DISTINCT * FROM team_aliases WHERE source_name IS NOT NULL AND target_name IS NOT NULL
), walks AS (
    SELECT DISTINCT grp, source_name, source_name AS name, [source_name] AS visited FROM named
    UNION ALL
    SELECT w.grp, w.source_name, n.target_name, list_append(w.visited, n.target_name)
    FROM walks w JOIN named n ON n.grp = w.grp AND n.source_name = w.name
    WHERE NOT list_contains(w.visited, n.target_name)
), finals AS (
    SELECT grp, source_name, name AS final_name, (min(len(visited)) - 1)::INTEGER AS hops
    FROM walks w
    WHERE NOT EXISTS (FROM named n WHERE n.grp = w.grp AND n.source_name = w.name AND n.target_name != n.source_name)
    GROUP BY ALL
)
SELECT * FROM (SELECT DISTINCT grp, source_name FROM named) LEFT JOIN finals USING (grp, source_name)
