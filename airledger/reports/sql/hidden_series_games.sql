-- uses: listing_candidates, resolve_snapshots, parse_lookup_responses
SELECT c.grp, c.snapshot_date, c.air_date, c.channel, c.comp, c.home, c.away,
    min(c.seq) AS seq, k.air_date AS kept_date, count(DISTINCT p.fixture_id) AS fixtures
FROM listing_candidates c
JOIN resolve_snapshots k ON k.grp = c.grp AND k.snapshot_date = c.snapshot_date AND k.channel = c.channel
    AND k.comp IS NOT DISTINCT FROM c.comp AND k.home = c.home AND k.away = c.away AND k.air_date < c.air_date
JOIN parse_lookup_responses p ON p.is_current AND p.status = 'live'
    AND p.lookup_key = coalesce(c.comp, 'nan') || '_' || c.air_date || '_' || c.home || '_vs_' || c.away
GROUP BY ALL
