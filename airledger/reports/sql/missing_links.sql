-- uses: keyed_snapshots, parse_lookup_responses, publish_links
WITH reached AS (
    SELECT p.fixture_id, s.channel, min(s.air_date) AS air_date, min(s.grp) AS grp, min(s.lookup_key) AS lookup_key
    FROM keyed_snapshots s
    JOIN parse_lookup_responses p ON p.lookup_key = s.lookup_key AND p.is_current AND p.status = 'live'
    WHERE s.snapshot_date = (SELECT max(snapshot_date) FROM raw_listings) AND s.air_date >= s.snapshot_date
    GROUP BY p.fixture_id, s.channel
), linked AS (
    SELECT fixture_id, channel FROM broadcast_links
    UNION SELECT fixture_id, channel FROM publish_links WHERE status = 'added'
)
SELECT *, 'https://fixtures.example/edit?e=' || fixture_id AS edit_url
FROM reached ANTI JOIN linked USING (fixture_id, channel)
