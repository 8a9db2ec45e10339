-- uses: rerun_day_after_edits, daily_delta, publish_links
WITH singles AS (
    SELECT s.*
    FROM rerun_day_after_edits s
    JOIN (SELECT max(snapshot_date) AS run_date FROM raw_listings)
        ON snapshot_date >= run_date - 2 AND air_date >= run_date
    QUALIFY count(*) OVER (PARTITION BY grp, air_date, channel, comp, home, away) = 1
), delta AS (
    SELECT *, coalesce(comp, 'nan') || '_' || air_date || '_' || home || '_vs_' || away AS lookup_key,
        row_number() OVER (
            PARTITION BY grp ORDER BY air_date, comp NULLS LAST, home, snapshot_date DESC, seq, channel, away
        ) - 1 AS row_no,
        NOT EXISTS (
            FROM daily_delta f
            WHERE f.grp = s.grp AND f.air_date = s.air_date AND f.channel = s.channel
                AND f.comp IS NOT DISTINCT FROM s.comp AND f.home = s.home AND f.away = s.away
        ) AS newly_in_delta
    FROM singles s
), matched AS (
    SELECT d.grp, d.row_no, p.pos, d.lookup_key, d.channel, d.home, d.away, p.fixture_id, p.status, p.error_code,
        d.newly_in_delta
    FROM delta d JOIN parse_lookup_responses p ON p.lookup_key = d.lookup_key AND p.is_current
    UNION ALL
    SELECT grp, row_no, NULL, lookup_key, channel, home, away, NULL, 'error', 'T', newly_in_delta
    FROM delta WHERE lookup_key NOT IN (SELECT lookup_key FROM lookup_responses)
), links AS (
    SELECT fixture_id, channel FROM broadcast_links
    UNION
    SELECT fixture_id, channel FROM publish_links WHERE status = 'added'
)
SELECT * REPLACE (CASE
    WHEN status != 'live' THEN status
    WHEN row_number() OVER (PARTITION BY status, fixture_id, channel ORDER BY grp, row_no, pos) = 1
        AND NOT EXISTS (FROM links l WHERE l.fixture_id = m.fixture_id AND l.channel = m.channel) THEN 'added'
    ELSE 'present'
END AS status)
FROM matched m
