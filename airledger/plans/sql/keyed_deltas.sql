-- The delta rows of every day with their search key.
-- uses: backfill_deltas
SELECT *, coalesce(comp, 'nan') || '_' || air_date || '_' || home || '_vs_' || away AS lookup_key
FROM backfill_deltas
