-- uses: import_snapshot_archive, alias_rows
WITH mentioned AS (
    SELECT file_path, snapshot_date, unnest(['channel', 'comp', 'team', 'team']) AS kind,
        unnest([NULL, grp, grp, grp]) AS grp, unnest([channel, comp, home, away]) AS name
    FROM import_snapshot_archive WHERE status = 'ok'
)
SELECT kind, grp, name, count(*) AS mentions, count(DISTINCT file_path) AS files,
    min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
FROM mentioned m
WHERE name IS NOT NULL
    AND NOT EXISTS (FROM alias_rows a WHERE a.kind = m.kind AND a.grp IS NOT DISTINCT
    FROM m.grp AND a.target_name = m.name)
GROUP BY ALL
