-- Every canonical reading of every listing.
-- uses: route_listings, parse_air_times
WITH translated AS MATERIALIZED (
    SELECT r.grp, r.snapshot_date, r.seq, t.air_date, l.time_text, r.sport,
        ch.target_name AS channel, c.target_name AS comp, h.target_name AS home, a.target_name AS away
    FROM route_listings r
    JOIN raw_listings l ON l.seq = r.seq
    JOIN parse_air_times t ON t.seq = r.seq AND t.status = 'ok'
    LEFT JOIN channel_aliases ch ON ch.source_name = r.channel
    LEFT JOIN comp_aliases c ON c.grp = r.grp AND c.source_name = r.comp
    LEFT JOIN team_aliases h ON h.grp = r.grp AND h.source_name = r.home_name
    LEFT JOIN team_aliases a ON a.grp = r.grp AND a.source_name = r.away_name
)
SELECT DISTINCT * FROM translated WHERE channel || home || away IS NOT NULL
