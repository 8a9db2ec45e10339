WITH RECURSIVE edges AS (
    SELECT grp, source_name AS name, target_name AS other FROM team_aliases
    UNION ALL SELECT grp, target_name, source_name FROM team_aliases
), reach AS (
    SELECT grp, name, name AS other FROM edges WHERE name IS NOT NULL
    UNION
    SELECT r.grp, r.name, e.other
    FROM reach r JOIN edges e ON e.grp = r.grp AND e.name = r.other AND e.other IS NOT NULL
)
SELECT r.grp, r.name, min(r.other) AS cluster_name, count(*) AS cluster_size, count(t.target_name) AS cluster_targets
FROM reach r
LEFT JOIN (SELECT DISTINCT grp, target_name FROM team_aliases) t ON t.grp = r.grp AND t.target_name = r.other
GROUP BY r.grp, r.name
