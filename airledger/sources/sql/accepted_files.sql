-- The archive's files that are named like snapshots.
SELECT *, split_part(file_path, '/', 1) AS desk, split_part(file_path, '/', 2) AS grp,
    try_strptime(split_part(file_path, '/', 4), 'scraped_%Y_%m_%d_df.csv')::DATE AS snapshot_date
FROM snapshot_files
WHERE regexp_full_match(file_path, '[^/]+/[^/]+/logs/scraped_\d{4}_\d\d_\d\d_df\.csv') AND snapshot_date IS NOT NULL
