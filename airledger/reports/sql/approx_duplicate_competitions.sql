-- uses: listing_sides
WITH rosters AS (
    SELECT sport, comp, name, count(*) OVER (PARTITION BY sport, comp) AS size
    FROM (SELECT *, lower(trim(unnest([home_name, away_name]), ' ')) AS name
          FROM listing_sides WHERE away_name IS NOT NULL)
    GROUP BY sport, comp, name
)
SELECT a.sport, a.comp AS comp_a, b.comp AS comp_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM rosters a JOIN rosters b ON a.sport = b.sport AND a.name = b.name AND a.comp < b.comp
WHERE a.size >= 4 AND b.size >= 4
GROUP BY a.sport, a.comp, b.comp, a.size, b.size
HAVING similarity >= 0.5
