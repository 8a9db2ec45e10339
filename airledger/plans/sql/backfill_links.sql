-- uses: keyed_deltas, parse_lookup_responses
WITH submitted AS (
    SELECT p.fixture_id, d.channel, min(d.run_date) AS first_day, first(d.grp ORDER BY d.run_date, d.grp) AS first_grp,
        count(*) AS submissions
    FROM keyed_deltas d
    JOIN parse_lookup_responses p ON p.lookup_key = d.lookup_key AND p.is_current AND p.status = 'live'
    GROUP BY p.fixture_id, d.channel
), existing AS (
    SELECT DISTINCT fixture_id, channel, true AS existed FROM broadcast_links WHERE channel IS NOT NULL
)
SELECT fixture_id, channel,
    CASE WHEN existed IS NULL THEN first_day END AS added_on, CASE WHEN existed IS NULL THEN first_grp END AS added_by,
    coalesce(submissions, 0) AS submissions
FROM existing FULL JOIN submitted USING (fixture_id, channel)
