WITH landings AS (
    SELECT channel, landed_at AS silent_from,
        lead(landed_at) OVER (PARTITION BY channel ORDER BY landed_at) AS resumed_at,
        max(landed_at) OVER () AS latest
    FROM (SELECT DISTINCT channel, landed_at FROM raw_listings)
)
SELECT channel, silent_from, resumed_at, date_sub('minute', silent_from, coalesce(resumed_at, latest)) AS silent_minutes
FROM landings
WHERE coalesce(resumed_at, latest) > silent_from + INTERVAL 36 HOUR
