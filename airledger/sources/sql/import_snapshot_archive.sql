-- uses: accepted_files
WITH lines AS (
    SELECT file_path, grp, snapshot_date, unnest(texts) AS line, generate_subscripts(texts, 1)::INTEGER AS line_no
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM accepted_files)
), fields AS (
    SELECT *,
        regexp_full_match(line || ',', '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*)?,){7}') AS is_whole,
        [
            nullif(CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line || ',', '(("([^"]|"")*")?[^,]*),', 1)
        ] AS cells,
        CASE WHEN is_whole AND regexp_full_match(cells[1], '\d{4}-\d\d-\d\d')
            THEN try_cast(cells[1] AS DATE) END AS air_date,
        CASE WHEN air_date IS NOT NULL THEN cells END AS good
    FROM lines
    WHERE line != '' AND NOT (line_no = 1 AND line = 'date,time,sport,channel,comp,ht,at')
)
SELECT file_path, line_no, grp, snapshot_date,
    CASE WHEN NOT is_whole THEN 'bad_fields' WHEN air_date IS NULL THEN 'bad_date' ELSE 'ok' END AS status,
    air_date, good[2] AS time_text, good[3] AS sport, good[4] AS channel,
    good[5] AS comp, good[6] AS home, good[7] AS away
FROM fields
