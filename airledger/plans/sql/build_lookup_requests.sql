-- uses: keyed_deltas
SELECT run_date, lookup_key,
    'https://fixtures.example/search?e='
        || replace(replace(replace(url_encode(lookup_key), '%20', '+'), '%2A', '*'), '~', '%7E') AS url,
    count(*) AS delta_rows, count(DISTINCT channel) AS channels,
    lookup_key IN (SELECT lookup_key FROM lookup_responses) AS answered
FROM keyed_deltas
GROUP BY run_date, lookup_key
