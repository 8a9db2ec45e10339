-- uses: route_listings, alias_rows
WITH used AS (
    SELECT kind, grp, name, count(*) AS uses
    FROM (
        SELECT 'channel' AS kind, NULL::VARCHAR AS grp, channel AS name FROM raw_listings
        UNION ALL SELECT 'comp', grp, comp FROM route_listings
        UNION ALL SELECT 'team', grp, unnest([home_name, away_name]) FROM route_listings WHERE away_name IS NOT NULL
    ) GROUP BY ALL
), defined AS (
    SELECT kind, grp, source_name AS name, count(*) AS alias_rows, count(DISTINCT target_name) AS targets
    FROM alias_rows WHERE source_name IS NOT NULL GROUP BY ALL
)
SELECT coalesce(u.kind, d.kind) AS kind, coalesce(u.grp, d.grp) AS grp, coalesce(u.name, d.name) AS name,
    coalesce(u.uses, 0) AS uses, coalesce(d.alias_rows, 0) AS alias_rows, coalesce(d.targets, 0) AS targets,
    CASE WHEN d.kind IS NULL THEN 'unmatched' WHEN u.kind IS NULL THEN 'unused' ELSE 'matched' END AS state
FROM used u FULL JOIN defined d ON u.kind = d.kind AND u.grp IS NOT DISTINCT FROM d.grp AND u.name = d.name
