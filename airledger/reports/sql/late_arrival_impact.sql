-- uses: listing_candidates, backfill_deltas
WITH seen AS (
    SELECT d.run_date, c.*
    FROM listing_candidates c
    JOIN raw_listings l ON l.seq = c.seq
    JOIN (SELECT DISTINCT snapshot_date AS run_date FROM raw_listings) d
        ON c.snapshot_date BETWEEN d.run_date - 2 AND d.run_date AND l.landed_at < d.run_date + INTERVAL 6 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY d.run_date, c.grp, c.snapshot_date, c.channel, c.comp, c.home, c.away ORDER BY c.air_date, c.seq
    ) = 1
), timely AS (
    SELECT run_date, grp, air_date, channel, comp, home, away FROM seen WHERE air_date >= run_date
    GROUP BY ALL HAVING count(*) = 1
), complete AS (
    SELECT run_date, grp, air_date, channel, comp, home, away FROM backfill_deltas
)
SELECT *, 'missed' AS effect FROM (FROM complete EXCEPT FROM timely)
UNION ALL
SELECT *, 'spurious' FROM (FROM timely EXCEPT FROM complete)
