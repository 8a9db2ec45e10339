-- uses: keyed_snapshots, parse_lookup_responses
WITH waiting AS (
    SELECT lookup_key, min(air_date) AS air_date, count(DISTINCT channel) AS channels, max(snapshot_date) AS today
    FROM keyed_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw_listings) AND air_date >= snapshot_date
    GROUP BY lookup_key
), latest AS (
    SELECT lookup_key, max(fetched_at) AS fetched_at FROM lookup_responses GROUP BY lookup_key
), answers AS (
    SELECT * FROM parse_lookup_responses WHERE is_current
), due AS (
    SELECT lookup_key, air_date, channels, CASE
        WHEN fetched_at IS NULL THEN 'never_asked'
        WHEN lookup_key IN (SELECT lookup_key FROM answers WHERE error_code IN ('J', 'K')) THEN 'bad_answer'
        WHEN fetched_at < today THEN 'not_found'
    END AS reason, fetched_at
    FROM waiting LEFT JOIN latest USING (lookup_key)
    WHERE lookup_key NOT IN (SELECT lookup_key FROM answers WHERE status != 'error')
)
SELECT *, 'https://fixtures.example/search?e='
    || replace(replace(replace(url_encode(lookup_key), '%20', '+'), '%2A', '*'), '~', '%7E') AS url
FROM due WHERE reason IS NOT NULL
