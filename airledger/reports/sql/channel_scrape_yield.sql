-- uses: listing_candidates, parse_lookup_responses
WITH supplied AS (
    SELECT l.channel AS guide_channel, p.fixture_id, c.channel, max(c.snapshot_date) AS last_yield
    FROM listing_candidates c
    JOIN raw_listings l ON l.seq = c.seq
    JOIN parse_lookup_responses p ON p.is_current AND p.status = 'live'
        AND p.lookup_key = coalesce(c.comp, 'nan') || '_' || c.air_date || '_' || c.home || '_vs_' || c.away
    WHERE c.air_date >= c.snapshot_date
    GROUP BY ALL
), shared AS (
    SELECT *, count(*) OVER (PARTITION BY fixture_id, channel) AS link_suppliers,
        count(DISTINCT guide_channel) OVER (PARTITION BY fixture_id) AS fixture_suppliers
    FROM supplied
)
SELECT guide_channel,
    (SELECT count(DISTINCT snapshot_date) FROM raw_listings l WHERE l.channel = guide_channel) AS scrape_days,
    count(fixture_id) AS links, count(*) FILTER (link_suppliers = 1) AS sole_links,
    count(DISTINCT fixture_id) FILTER (fixture_suppliers = 1) AS sole_fixtures, max(last_yield) AS last_yield
FROM (SELECT DISTINCT source_name AS guide_channel FROM channel_aliases WHERE source_name IS NOT NULL)
LEFT JOIN shared USING (guide_channel)
GROUP BY guide_channel
