-- The sighting named is the first scraped, which holds when all listings arrive in one batch.
-- uses: listing_candidates
SELECT grp, air_date, channel, comp, home, away, min(seq) AS seq
FROM listing_candidates WHERE air_date >= snapshot_date
GROUP BY ALL
