-- uses: legacy_delta_replay, parse_lookup_responses
WITH keyed AS (
    SELECT run_date, comp || '_' || air_date || '_' || home || '_vs_' || away AS lookup_key FROM legacy_delta_replay
), outcomes AS (
    SELECT run_date, coalesce(error_code, status) AS outcome
    FROM keyed JOIN parse_lookup_responses USING (lookup_key) WHERE is_current
    UNION ALL
    SELECT run_date, 'T' FROM keyed WHERE lookup_key NOT IN (SELECT lookup_key FROM lookup_responses)
    UNION ALL
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE, NULL FROM raw_listings
)
SELECT run_date, count(*) FILTER (outcome = 'live') AS submitted, count(*) FILTER (outcome = 'postponed') AS postponed,
    count(*) FILTER (outcome = 'T') AS not_found, count(*) FILTER (outcome = 'J') AS bad_json,
    count(*) FILTER (outcome = 'K') AS missing_key, submitted - postponed - not_found - bad_json AS net
FROM outcomes
GROUP BY run_date
