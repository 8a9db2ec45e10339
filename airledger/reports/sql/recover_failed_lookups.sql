-- uses: keyed_snapshots, parse_lookup_responses
WITH missed AS (
    SELECT DISTINCT comp, air_date, home, away FROM keyed_snapshots
    WHERE comp IS NOT NULL
        AND lookup_key NOT IN (SELECT lookup_key FROM parse_lookup_responses WHERE is_current AND status != 'error')
), variants AS (
    SELECT *, unnest([1, 2, 3]) AS turn, unnest(['swapped', 'day_after', 'day_before']) AS repair, unnest([
        comp || '_' || air_date || '_' || away || '_vs_' || home,
        comp || '_' || (air_date + 1) || '_' || home || '_vs_' || away,
        comp || '_' || (air_date - 1) || '_' || home || '_vs_' || away
    ]) AS matched_key
    FROM missed
)
SELECT comp, air_date, home, away, repair, matched_key, fixture_id
FROM variants JOIN parse_lookup_responses ON lookup_key = matched_key AND is_current AND status = 'live'
QUALIFY row_number() OVER (PARTITION BY comp, air_date, home, away ORDER BY turn, pos) = 1
