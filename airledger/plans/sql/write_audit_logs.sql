-- uses: publish_links
SELECT grp, row_no, pos, status, (SELECT max(snapshot_date) FROM raw_listings) || ' 06:00:00' AS stamp_text,
    '*** ' || home || ' vs ' || away || CASE status
        WHEN 'added' THEN ' on ' || channel || ' added.'
        WHEN 'postponed' THEN ' is postponed. ***'
        ELSE ' on ' || channel || ' cannot be found. Error Code: ' || error_code || ' ***'
    END AS message
FROM publish_links
WHERE status != 'present'
