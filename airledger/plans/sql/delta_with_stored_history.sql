-- uses: resolve_snapshots, import_snapshot_archive
WITH history AS (
    SELECT grp, snapshot_date, air_date, time_text, sport, channel, comp, home, away FROM resolve_snapshots
    UNION ALL
    SELECT grp, snapshot_date, air_date, time_text, sport, channel, comp, home, away FROM import_snapshot_archive
    WHERE status = 'ok' AND snapshot_date NOT IN (SELECT snapshot_date FROM raw_listings)
), runs AS (
    SELECT snapshot_date AS run_date FROM raw_listings UNION SELECT snapshot_date FROM history
)
SELECT d.run_date, h.*
FROM runs d
JOIN history h ON h.snapshot_date BETWEEN d.run_date - 2 AND d.run_date AND h.air_date >= d.run_date
QUALIFY count(*) OVER (PARTITION BY d.run_date, grp, air_date, channel, comp, home, away) = 1
