-- uses: resolve_snapshots, parse_air_times
SELECT s.air_date, comp, home, away, list(DISTINCT channel ORDER BY channel) AS channels,
    count(DISTINCT channel) AS channel_count, list(DISTINCT grp ORDER BY grp) AS grps,
    min(air_at) AS first_start, max(air_at) AS last_start
FROM resolve_snapshots s JOIN parse_air_times USING (seq)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw_listings) AND s.air_date >= snapshot_date
GROUP BY ALL
