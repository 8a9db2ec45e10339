-- uses: resolve_snapshots
WITH islands AS (
    SELECT *, snapshot_date - row_number() OVER (
        PARTITION BY grp, air_date, channel, comp, home, away, time_text ORDER BY snapshot_date
    )::INTEGER AS island
    FROM resolve_snapshots
)
SELECT grp, air_date, channel, comp, home, away,
    row_number() OVER (PARTITION BY grp, air_date, channel, comp, home, away
        ORDER BY min(snapshot_date))::INTEGER AS span_no,
    time_text, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
    max(snapshot_date) = (SELECT max(snapshot_date) FROM raw_listings) AS is_open
FROM islands
GROUP BY grp, air_date, channel, comp, home, away, time_text, island
