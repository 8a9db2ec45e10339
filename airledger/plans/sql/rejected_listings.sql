-- uses: route_listings, parse_air_times, listing_candidates
SELECT r.grp, r.seq, r.snapshot_date,
    CASE
        WHEN t.status = 'missing' THEN 'missing_date'
        WHEN t.status = 'bad' THEN 'bad_date'
        WHEN r.away_name IS NULL THEN 'no_separator'
        WHEN NOT EXISTS (FROM channel_aliases a WHERE a.source_name = r.channel AND a.target_name IS NOT NULL)
            THEN 'unknown_channel'
        WHEN NOT EXISTS (
            FROM team_aliases a WHERE a.grp = r.grp AND a.source_name = r.home_name AND a.target_name IS NOT NULL
        ) THEN 'unknown_home'
        ELSE 'unknown_away'
    END AS reason,
    l.date_text, l.time_text, l.channel, l.comp, l.teams
FROM route_listings r
JOIN raw_listings l ON l.seq = r.seq
JOIN parse_air_times t ON t.seq = r.seq
WHERE NOT EXISTS (FROM listing_candidates c WHERE c.grp = r.grp AND c.seq = r.seq)
