-- uses: keyed_deltas, parse_lookup_responses
SELECT p.fixture_id, d.channel, p.response_id, p.fetched_at
FROM keyed_deltas d JOIN parse_lookup_responses p ON p.lookup_key = d.lookup_key AND p.status = 'live'
WHERE NOT EXISTS (FROM broadcast_links l WHERE l.fixture_id = p.fixture_id AND l.channel = d.channel)
QUALIFY row_number() OVER (PARTITION BY p.fixture_id, d.channel ORDER BY p.fetched_at, p.response_id) = 1
