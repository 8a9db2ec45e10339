WITH responses AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document,
        row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_current
    FROM (SELECT DISTINCT * FROM lookup_responses)
), checked AS (
    SELECT *, CASE
        WHEN document IS NULL THEN 'J'
        WHEN json_type(document) != 'OBJECT' THEN 'T'
        WHEN NOT list_contains(json_keys(document), 'event') THEN 'K'
        WHEN json_type(document, '$.event') IS DISTINCT FROM 'ARRAY' THEN 'T'
    END AS error_code
    FROM responses
), entries AS (
    SELECT response_id, document, unnest(range(json_array_length(document, '$.event')::BIGINT))::INTEGER AS pos
    FROM checked WHERE error_code IS NULL
), fields AS (
    SELECT response_id, pos, json_extract(document, '$.event[' || pos || ']') AS entry,
        json_extract_string(entry, '$.strPostponed') IS NOT DISTINCT FROM 'yes' AS postponed,
        CASE WHEN json_type(entry, '$.idEvent') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(entry, '$.idEvent') END AS id,
        CASE
            WHEN json_type(entry) IS DISTINCT FROM 'OBJECT' THEN 'T'
            WHEN NOT list_contains(json_keys(entry), 'strPostponed') THEN 'K'
            WHEN postponed THEN NULL
            WHEN NOT list_contains(json_keys(entry), 'idEvent') THEN 'K'
            WHEN id IS NULL THEN 'T'
        END AS error_code
    FROM entries
), parsed AS (
    SELECT response_id, pos, postponed, id, error_code FROM fields f
    WHERE NOT EXISTS (FROM fields e WHERE e.response_id = f.response_id AND e.pos < f.pos AND e.error_code IS NOT NULL)
    UNION ALL
    SELECT response_id, NULL, NULL, NULL, error_code FROM checked WHERE error_code IS NOT NULL
)
SELECT response_id, pos, lookup_key, fetched_at, is_current,
    CASE WHEN error_code IS NOT NULL THEN 'error' WHEN postponed THEN 'postponed' ELSE 'live' END AS status,
    CASE WHEN error_code IS NULL THEN id END AS fixture_id, error_code
FROM parsed JOIN responses USING (response_id)
