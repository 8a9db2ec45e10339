-- uses: resolve_as_of_edits
SELECT d.run_date, s.*
FROM (SELECT DISTINCT snapshot_date AS run_date FROM raw_listings) d
JOIN resolve_as_of_edits s ON s.snapshot_date BETWEEN d.run_date - 2 AND d.run_date AND s.air_date >= d.run_date
QUALIFY count(*) OVER (PARTITION BY d.run_date, grp, air_date, channel, comp, home, away) = 1
