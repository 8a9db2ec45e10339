-- uses: resolve_snapshots
WITH fixtures AS (
    SELECT grp, air_date, comp, home, away, count(DISTINCT channel) AS channels FROM resolve_snapshots GROUP BY ALL
), totals AS (
    SELECT grp, air_date, count(DISTINCT channel) AS total FROM resolve_snapshots GROUP BY ALL
)
SELECT grp, air_date,
    row_number() OVER (PARTITION BY grp, air_date
        ORDER BY channels DESC, comp NULLS LAST, home, away)::INTEGER AS place,
    comp, home, away, channels, channels / total AS reach_share
FROM fixtures JOIN totals USING (grp, air_date)
QUALIFY place <= 5
