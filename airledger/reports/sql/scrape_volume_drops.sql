WITH counts AS (
    SELECT channel, snapshot_date, count(*) AS n FROM raw_listings GROUP BY ALL
), days AS (
    SELECT channel, unnest(
        generate_series(min(snapshot_date), (SELECT max(snapshot_date) FROM raw_listings), INTERVAL 1 DAY)
    )::DATE AS snapshot_date
    FROM counts GROUP BY channel
), compared AS (
    SELECT d.channel, d.snapshot_date, coalesce(c.n, 0) AS listings, median(b.n) AS baseline,
        count(*)::INTEGER AS base_days
    FROM days d
    JOIN counts b ON b.channel = d.channel AND b.snapshot_date BETWEEN d.snapshot_date - 7 AND d.snapshot_date - 1
    LEFT JOIN counts c ON c.channel = d.channel AND c.snapshot_date = d.snapshot_date
    GROUP BY ALL
)
SELECT *, CASE WHEN listings = 0 THEN 'missing' ELSE 'low' END AS alert
FROM compared WHERE base_days >= 3 AND 2 * listings < baseline
