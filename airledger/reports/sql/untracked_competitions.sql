-- uses: listing_sides, route_listings
WITH untracked AS (
    FROM listing_sides
    WHERE sport IS NOT NULL AND comp IS NOT NULL AND away_name IS NOT NULL AND seq NOT IN (SELECT seq
    FROM route_listings)
), best AS (
    SELECT u.sport, u.comp, h.grp, count(DISTINCT u.seq) AS known
    FROM untracked u
    JOIN team_aliases h ON h.source_name = u.home_name AND h.target_name IS NOT NULL
    WHERE contains(u.sport, CASE WHEN contains(h.grp, 'Football') THEN 'Football' ELSE h.grp END)
        AND EXISTS (FROM team_aliases a
            WHERE a.grp = h.grp AND a.source_name = u.away_name AND a.target_name IS NOT NULL)
    GROUP BY u.sport, u.comp, h.grp
    QUALIFY row_number() OVER (PARTITION BY u.sport, u.comp ORDER BY known DESC, h.grp) = 1
)
SELECT sport, comp, count(*) AS listings, count(DISTINCT channel) AS channels,
    grp AS best_grp, coalesce(known, 0) AS known_listings
FROM untracked LEFT JOIN best USING (sport, comp)
GROUP BY ALL
