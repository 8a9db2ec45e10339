-- uses: resolve_snapshots
WITH singles AS (
    SELECT d.run_date, s.*
    FROM (SELECT DISTINCT snapshot_date AS run_date FROM raw_listings) d
    JOIN resolve_snapshots s ON s.snapshot_date BETWEEN d.run_date - 2 AND d.run_date AND s.air_date >= d.run_date
    QUALIFY count(*) OVER (PARTITION BY d.run_date, grp, air_date, channel, comp, home, away) = 1
)
SELECT run_date, grp,
    row_number() OVER (
        PARTITION BY run_date, grp ORDER BY air_date, comp NULLS LAST, home, snapshot_date DESC, seq, channel, away
    ) - 1 AS row_no,
    snapshot_date, seq, air_date, time_text, sport, channel, comp, home, away
FROM singles
