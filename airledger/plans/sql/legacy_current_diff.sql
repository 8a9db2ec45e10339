-- uses: legacy_delta_replay, backfill_deltas
WITH sides AS (
    SELECT air_date, channel, comp, home, away, run_date AS legacy_day, NULL::DATE AS current_day
    FROM legacy_delta_replay
    UNION ALL
    SELECT air_date, channel, comp, home, away, NULL, run_date FROM backfill_deltas
    WHERE grp IN ('Rugby Union', 'Rugby League')
)
SELECT air_date, channel, comp, home, away,
    count(DISTINCT legacy_day) AS legacy_days, count(DISTINCT current_day) AS current_days,
    min(legacy_day) AS legacy_first, min(current_day) AS current_first,
    CASE
        WHEN current_first IS NULL THEN 'legacy_only'
        WHEN legacy_first IS NULL THEN 'current_only'
        WHEN legacy_first = current_first THEN 'same_day'
        WHEN legacy_first < current_first THEN 'legacy_earlier'
        ELSE 'current_earlier'
    END AS verdict
FROM sides
GROUP BY air_date, channel, comp, home, away
