-- uses: parse_air_times
SELECT l.snapshot_date, l.seq, t.air_date, l.time_text, l.sport,
    ch.target_name AS channel, c.target_name AS comp, h.target_name AS home, a.target_name AS away
FROM (SELECT *, strpos(teams, ' - ') AS cut FROM raw_listings) l
JOIN parse_air_times t ON t.seq = l.seq AND t.status = 'ok'
JOIN channel_aliases ch ON ch.source_name = l.channel AND ch.target_name IS NOT NULL
JOIN comp_aliases c ON c.grp = 'Rugby Union' AND c.source_name = l.comp AND c.target_name IS NOT NULL
JOIN team_aliases h ON h.grp = c.grp AND h.source_name = left(l.teams, l.cut - 1) AND h.target_name IS NOT NULL
JOIN team_aliases a ON a.grp = c.grp AND a.source_name = substr(l.teams, l.cut + 3) AND a.target_name IS NOT NULL
WHERE l.cut > 0 AND l.sport IN ('Rugby Union', 'Rugby League') AND l.comp IN (SELECT comp FROM legacy_watchlist)
