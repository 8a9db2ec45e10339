-- uses: route_listings
WITH names AS (
    SELECT grp, name, count(DISTINCT seq) AS listings, count(DISTINCT channel) AS channels,
        min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
    FROM (SELECT *, unnest([home_name, away_name]) AS name FROM route_listings WHERE away_name IS NOT NULL)
    GROUP BY ALL
)
SELECT *, EXISTS (FROM team_aliases a WHERE a.grp = n.grp AND a.source_name = n.name) AS blank_alias,
    row_number() OVER (PARTITION BY grp ORDER BY listings DESC, name) AS priority
FROM names n
WHERE NOT EXISTS (FROM team_aliases a WHERE a.grp = n.grp AND a.source_name = n.name AND a.target_name IS NOT NULL)
