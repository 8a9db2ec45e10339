-- uses: keyed_snapshots, parse_lookup_responses
WITH hits AS (
    SELECT p.lookup_key, l.channel
    FROM parse_lookup_responses p LEFT JOIN broadcast_links l USING (fixture_id)
    WHERE p.is_current AND p.status != 'error'
), flagged AS (
    SELECT *, lookup_key IN (SELECT lookup_key FROM hits) AS is_found,
        EXISTS (FROM hits h WHERE h.lookup_key = b.lookup_key AND h.channel = b.channel) AS is_linked
    FROM (SELECT DISTINCT grp, comp, channel, lookup_key, [air_date::VARCHAR, comp, home, away] AS fixture
          FROM keyed_snapshots) b
), scoped AS (
    SELECT 'comp' AS level, * FROM flagged
    UNION ALL SELECT 'group', * REPLACE (NULL AS comp) FROM flagged
    UNION ALL SELECT 'all', * REPLACE (NULL AS grp, NULL AS comp) FROM flagged
)
SELECT level, grp, comp, count(*) AS broadcasts, count(DISTINCT fixture) AS fixtures,
    count(DISTINCT channel) AS channels,
    count(*) FILTER (is_found) AS found,
        count(*) FILTER (is_linked) AS linked, linked / nullif(found, 0) AS linked_share
FROM scoped
GROUP BY level, grp, comp
