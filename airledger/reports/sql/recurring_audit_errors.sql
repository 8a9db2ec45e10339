-- uses: logged_entries
WITH mentions AS (
    SELECT *, unnest(list_distinct([home, away])) AS team FROM logged_entries
)
SELECT team, count(code) AS errors, count(*) - count(code) AS additions,
    count(DISTINCT logged_at::DATE) FILTER (code IS NOT NULL) AS error_days,
    count(DISTINCT channel) FILTER (code IS NOT NULL) AS error_channels,
    max(logged_at) FILTER (code IS NOT NULL) AS last_error_at,
    first(code ORDER BY uses DESC, code) FILTER (code IS NOT NULL) AS top_code
FROM (SELECT *, count(*) OVER (PARTITION BY team, code) AS uses FROM mentions)
GROUP BY team
HAVING error_days >= 2
