-- uses: route_listings, rejected_listings, listing_candidates, resolve_snapshots
WITH grid AS (
    SELECT grp, unnest((SELECT list(DISTINCT snapshot_date) FROM raw_listings)) AS snapshot_date
    FROM (SELECT DISTINCT grp FROM comp_aliases)
), steps AS (
    SELECT grp, snapshot_date, 'routed' AS step, 1 AS n FROM route_listings
    UNION ALL SELECT grp, snapshot_date, 'rejected', 1 FROM rejected_listings
    UNION ALL SELECT grp, snapshot_date, 'bad_date', 1 FROM rejected_listings WHERE reason = 'bad_date'
    UNION ALL SELECT grp, snapshot_date, 'fanned', count(*) FROM listing_candidates GROUP BY grp, snapshot_date, seq
    UNION ALL SELECT grp, snapshot_date, 'kept', 1 FROM resolve_snapshots
    UNION ALL SELECT grp, snapshot_date, 'null_comp', 1 FROM resolve_snapshots WHERE comp IS NULL
)
SELECT grp, snapshot_date, count(*) FILTER (step = 'routed') AS routed, count(*) FILTER (step = 'rejected') AS rejected,
    coalesce(sum(n) FILTER (step = 'fanned'), 0)::BIGINT AS candidates,
    coalesce(max(n) FILTER (step = 'fanned'), 0) AS max_fan_out,
    count(*) FILTER (step = 'kept') AS kept, count(*) FILTER (step = 'null_comp') AS null_comp,
    count(*) FILTER (step = 'bad_date') = 0 AS strict_ok
FROM grid LEFT JOIN steps USING (grp, snapshot_date)
GROUP BY grp, snapshot_date
