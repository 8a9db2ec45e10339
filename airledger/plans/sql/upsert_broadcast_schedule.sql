-- uses: resolve_snapshots
WITH broadcasts AS (
    SELECT grp, air_date, channel, comp, home, away,
        arg_max(time_text, snapshot_date) AS time_text, arg_max(sport, snapshot_date) AS sport,
        min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS days_seen
    FROM resolve_snapshots GROUP BY ALL
)
SELECT *, CASE
    WHEN last_seen = (SELECT max(snapshot_date) FROM raw_listings) THEN 'listed'
    WHEN last_seen < air_date THEN 'dropped'
    ELSE 'aired'
END AS state
FROM broadcasts
