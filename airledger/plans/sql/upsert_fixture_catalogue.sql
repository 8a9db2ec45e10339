-- uses: parse_lookup_responses
SELECT fixture_id, lookup_key, response_id, status = 'postponed' AS postponed,
    bool_or(status = 'postponed') OVER fixture AS ever_postponed,
    min(fetched_at) OVER fixture AS first_fetched_at, fetched_at AS last_fetched_at
FROM parse_lookup_responses
WHERE fixture_id IS NOT NULL
WINDOW fixture AS (PARTITION BY fixture_id)
QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
