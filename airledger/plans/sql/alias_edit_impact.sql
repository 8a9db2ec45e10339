-- uses: resolve_snapshots, edited_snapshots
SELECT grp, air_date, channel, comp, home, away,
    count(*) FILTER (version = 'given') AS days_before, count(*) FILTER (version = 'final') AS days_after,
    CASE WHEN days_before = 0 THEN 'gained' WHEN days_after = 0 THEN 'lost' ELSE 'changed' END AS effect
FROM (SELECT 'given' AS version, * FROM resolve_snapshots UNION ALL SELECT * FROM edited_snapshots)
GROUP BY grp, air_date, channel, comp, home, away
HAVING days_before != days_after
