-- Each step holds the output of its day (age 0) and of the day before (age 1), and a blank row that keeps time.
-- uses: legacy_resolve
WITH RECURSIVE steps AS (
    SELECT min(snapshot_date) - 1 AS run_date, NULL::INTEGER AS age, (SELECT l FROM legacy_resolve l LIMIT 0) AS listing
    FROM raw_listings
    UNION ALL (
        WITH pool AS (
            SELECT run_date + 1 AS run_date, listing FROM steps WHERE age IS NOT NULL
            UNION ALL
            SELECT l.snapshot_date, l
            FROM legacy_resolve l JOIN steps s ON s.age IS NULL AND l.snapshot_date = s.run_date + 1
        ), advanced AS (
            SELECT run_date + 1 AS run_date, age + 1 AS age, listing FROM steps WHERE age IS DISTINCT FROM 1
            UNION ALL
            SELECT run_date, 0, listing FROM pool
            QUALIFY count(*) OVER (PARTITION BY listing.channel || listing.home || listing.away) = 1
                AND run_date - listing.air_date NOT IN (1, 2)
        )
        FROM advanced WHERE run_date <= (SELECT max(snapshot_date) FROM raw_listings)
    )
)
SELECT run_date, unnest(listing) FROM steps WHERE age = 0
