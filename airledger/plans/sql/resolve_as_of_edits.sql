-- uses: edited_snapshots
SELECT * EXCLUDE (version) FROM edited_snapshots WHERE version = 'as_of'
