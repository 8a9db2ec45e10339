-- uses: listing_candidates
SELECT * FROM listing_candidates
QUALIFY row_number() OVER (PARTITION BY grp, snapshot_date, channel, comp, home, away ORDER BY air_date, seq) = 1
