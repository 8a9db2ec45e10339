-- uses: backfill_deltas
SELECT * EXCLUDE (row_no) FROM backfill_deltas
