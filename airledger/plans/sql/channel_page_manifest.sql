SELECT d.snapshot_date, c.channel, 'https://guide.example/channels/' || c.channel AS url, count(p.page_id) AS pages,
    first(p.page_id ORDER BY p.fetched_at DESC, p.page_id DESC) AS last_page_id,
    d.snapshot_date NOT IN (SELECT snapshot_date FROM raw_listings) AS pending
FROM (SELECT DISTINCT source_name AS channel FROM channel_aliases) c
JOIN (SELECT DISTINCT snapshot_date FROM guide_pages) d ON c.channel IS NOT NULL
LEFT JOIN guide_pages p ON p.snapshot_date = d.snapshot_date AND p.channel = c.channel
GROUP BY d.snapshot_date, c.channel
