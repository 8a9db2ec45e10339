-- uses: backfill_deltas
SELECT * EXCLUDE (run_date) FROM backfill_deltas WHERE run_date = (SELECT max(snapshot_date) FROM raw_listings)
