-- uses: listing_sides
WITH RECURSIVE opponents AS (
    SELECT DISTINCT sport, trim(unnest([home_name, away_name]), ' ') AS name,
        trim(unnest([away_name, home_name]), ' ') AS other
    FROM listing_sides WHERE sport IS NOT NULL AND away_name IS NOT NULL
), reached (sport, name, grp, hops) USING KEY (sport, name) AS (
    SELECT o.sport, o.name, min(a.grp), 0
    FROM opponents o JOIN team_aliases a ON a.source_name = o.name AND a.target_name IS NOT NULL
    WHERE contains(o.sport, CASE WHEN contains(a.grp, 'Football') THEN 'Football' ELSE a.grp END)
    GROUP BY o.sport, o.name
    UNION ALL
    SELECT o.sport, o.other, min(r.grp), min(r.hops) + 1
    FROM reached r JOIN opponents o ON o.sport = r.sport AND o.name = r.name
    WHERE NOT EXISTS (FROM recurring.reached seen WHERE seen.sport = o.sport AND seen.name = o.other)
    GROUP BY o.sport, o.other
)
SELECT * FROM (SELECT DISTINCT sport, name FROM opponents) LEFT JOIN reached USING (sport, name)
WHERE hops IS DISTINCT FROM 0
