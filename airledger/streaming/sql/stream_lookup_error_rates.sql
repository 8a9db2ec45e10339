-- uses: parse_lookup_responses
WITH periods AS (
    SELECT response_id,
        time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45])) AS period_start
    FROM (SELECT DISTINCT * FROM lookup_responses)
)
SELECT period_start, count(*) AS responses, count(*) FILTER (error_code = 'J') AS bad_json,
    count(*) FILTER (error_code = 'K') AS missing_key, count(*) FILTER (error_code = 'T') AS not_found,
    bad_json > responses / 2 AS outage
FROM periods LEFT JOIN (FROM parse_lookup_responses WHERE status = 'error') USING (response_id)
GROUP BY period_start
