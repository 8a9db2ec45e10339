-- uses: resolve_snapshots
SELECT grp, snapshot_date,
    row_number() OVER (PARTITION BY grp, snapshot_date ORDER BY air_date, comp NULLS LAST, home, seq, channel, away) - 1
        AS row_no,
    air_date, time_text, nullif(sport, '') AS sport, nullif(channel, '') AS channel,
    nullif(comp, '') AS comp, nullif(home, '') AS home, nullif(away, '') AS away
FROM resolve_snapshots
