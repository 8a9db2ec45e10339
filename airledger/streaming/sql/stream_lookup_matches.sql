-- uses: listing_candidates
WITH requests AS (
    SELECT DISTINCT c.seq, l.landed_at,
        coalesce(c.comp, 'nan') || '_' || c.air_date || '_' || c.home || '_vs_' || c.away AS lookup_key
    FROM listing_candidates c JOIN raw_listings l USING (seq) WHERE c.air_date >= c.snapshot_date
)
SELECT q.seq, q.lookup_key, r.response_id, q.landed_at, r.fetched_at
FROM requests q
LEFT JOIN (SELECT DISTINCT * FROM lookup_responses) r ON r.lookup_key = q.lookup_key
    AND r.fetched_at > q.landed_at - INTERVAL 24 HOUR AND r.fetched_at < q.landed_at + INTERVAL 24 HOUR
