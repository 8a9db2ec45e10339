-- uses: publish_links
WITH added AS (
    SELECT *, row_number() OVER (PARTITION BY grp ORDER BY row_no, pos) - 1 AS place
    FROM publish_links WHERE status = 'added'
)
SELECT (SELECT max(snapshot_date) FROM raw_listings) AS run_date, grp, place // 25 AS batch_no,
    (place % 25)::INTEGER AS item_no, (count(*) OVER (PARTITION BY grp, place // 25))::INTEGER AS batch_links,
    fixture_id, channel, 'https://fixtures.example/edit?e=' || fixture_id AS edit_url
FROM added
