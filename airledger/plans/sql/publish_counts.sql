-- uses: daily_delta, publish_links
SELECT (SELECT max(snapshot_date) FROM raw_listings) AS run_date, g.grp,
    (SELECT count(*) FROM daily_delta d WHERE d.grp = g.grp) AS delta_rows,
    count(*) FILTER (status = 'added') AS added, count(*) FILTER (status = 'present') AS present,
    count(*) FILTER (status = 'postponed') AS postponed, count(*) FILTER (status = 'error') AS errors,
    g.grp NOT IN (SELECT grp FROM daily_delta) AS no_events
FROM (SELECT DISTINCT grp FROM comp_aliases) g
LEFT JOIN publish_links p ON p.grp = g.grp
GROUP BY g.grp
