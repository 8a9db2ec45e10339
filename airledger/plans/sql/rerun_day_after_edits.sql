-- uses: resolve_snapshots, edited_snapshots
SELECT * FROM resolve_snapshots WHERE snapshot_date < (SELECT max(snapshot_date) FROM raw_listings)
UNION ALL
SELECT * EXCLUDE (version) FROM edited_snapshots
WHERE version = 'final' AND snapshot_date = (SELECT max(snapshot_date) FROM raw_listings)
