-- uses: keyed_snapshots, parse_lookup_responses
WITH supported AS (
    SELECT p.fixture_id, s.channel, min(s.air_date) AS air_date, max(s.snapshot_date) AS last_seen,
        bool_or(p.status = 'postponed') AS postponed
    FROM keyed_snapshots s
    JOIN parse_lookup_responses p ON p.lookup_key = s.lookup_key AND p.is_current
    WHERE s.air_date >= (SELECT max(snapshot_date) FROM raw_listings)
    GROUP BY p.fixture_id, s.channel
)
SELECT * EXCLUDE (postponed), CASE WHEN postponed THEN 'postponed' ELSE 'withdrawn' END AS reason
FROM supported SEMI JOIN broadcast_links USING (fixture_id, channel)
WHERE postponed OR last_seen < (SELECT max(snapshot_date) FROM raw_listings)
