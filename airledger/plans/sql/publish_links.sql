-- uses: keyed_deltas, parse_lookup_responses
WITH delta AS (
    FROM keyed_deltas WHERE run_date = (SELECT max(snapshot_date) FROM raw_listings)
), matched AS (
    SELECT d.grp, d.row_no, p.pos, d.lookup_key, d.channel, d.home, d.away, p.fixture_id, p.status, p.error_code
    FROM delta d JOIN parse_lookup_responses p ON p.lookup_key = d.lookup_key AND p.is_current
    UNION ALL
    SELECT grp, row_no, NULL, lookup_key, channel, home, away, NULL, 'error', 'T'
    FROM delta WHERE lookup_key NOT IN (SELECT lookup_key FROM lookup_responses)
)
SELECT * REPLACE (CASE
    WHEN status != 'live' THEN status
    WHEN row_number() OVER (PARTITION BY status, fixture_id, channel ORDER BY grp, row_no, pos) = 1
        AND NOT EXISTS (FROM broadcast_links l WHERE l.fixture_id = m.fixture_id AND l.channel = m.channel) THEN 'added'
    ELSE 'present'
END AS status)
FROM matched m
