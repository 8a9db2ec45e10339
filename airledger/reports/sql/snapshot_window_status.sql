-- uses: accepted_files, import_snapshot_archive
WITH files AS (
    SELECT f.desk, f.grp, f.snapshot_date, count(*) FILTER (l.status = 'ok') AS good_rows
    FROM accepted_files f LEFT JOIN import_snapshot_archive l USING (file_path)
    GROUP BY ALL
), runs AS (
    SELECT desk, grp, unnest(
        (SELECT generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY) FROM files)
    )::DATE AS run_date
    FROM (SELECT DISTINCT desk, grp FROM files)
), needed AS (
    SELECT *, run_date - unnest([0, 1, 2]) AS snapshot_date FROM runs
)
SELECT desk, grp, run_date, count(good_rows)::INTEGER AS files_found,
    (count(*) FILTER (good_rows = 0))::INTEGER AS empty_files, coalesce(sum(good_rows), 0)::BIGINT AS window_rows,
    coalesce(list(strftime(snapshot_date, '%Y_%m_%d') ORDER BY snapshot_date DESC) FILTER (good_rows IS NULL), [])
        AS missing_labels,
    count(good_rows) = 3 AS strict_ok
FROM needed LEFT JOIN files USING (desk, grp, snapshot_date)
GROUP BY desk, grp, run_date
