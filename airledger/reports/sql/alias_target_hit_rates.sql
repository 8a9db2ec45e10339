-- uses: keyed_snapshots, parse_lookup_responses
WITH ambiguous AS (
    FROM (SELECT DISTINCT * FROM team_aliases WHERE source_name IS NOT NULL AND target_name IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY grp, source_name) > 1
), searches AS (
    SELECT grp, unnest([home, away]) AS target_name, lookup_key,
        lookup_key IN (SELECT lookup_key FROM parse_lookup_responses WHERE is_current AND status != 'error') AS found
    FROM keyed_snapshots
), rates AS (
    SELECT grp, source_name, target_name,
        count(DISTINCT lookup_key) AS keys_tried, count(DISTINCT lookup_key) FILTER (found) AS keys_found
    FROM ambiguous LEFT JOIN searches USING (grp, target_name) GROUP BY ALL
)
SELECT *, CASE
    WHEN keys_found > 0 THEN 'confirmed'
    WHEN keys_tried > 0 AND sum(keys_found) OVER (PARTITION BY grp, source_name) > 0 THEN 'dead'
    ELSE 'unknown'
END AS verdict
FROM rates
