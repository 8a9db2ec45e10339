-- The batches of the error replay and the backfill. Those of the daily run would need the guide pages parsed.
-- uses: replay_error_log, keyed_deltas, parse_lookup_responses
WITH offers AS (
    SELECT 0 AS turn, 'initial' AS job, NULL::DATE AS run_date, NULL AS grp, NULL AS row_no, NULL AS pos, *
    FROM broadcast_links
    UNION ALL
    SELECT 1, 'replay_error_log', NULL, NULL, NULL, NULL, fixture_id, channel
    FROM replay_error_log WHERE status = 'recovered'
    UNION ALL
    SELECT 2, 'backfill_links', d.run_date, d.grp, d.row_no, p.pos, p.fixture_id, d.channel
    FROM keyed_deltas d
    JOIN parse_lookup_responses p ON p.lookup_key = d.lookup_key AND p.is_current AND p.status = 'live'
), firsts AS (
    FROM offers
    QUALIFY row_number() OVER (PARTITION BY fixture_id, channel ORDER BY turn, run_date, grp, row_no, pos) = 1
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY job, run_date, grp ORDER BY row_no, pos, fixture_id, channel) - 1 AS place
    FROM firsts WHERE turn > 0
)
SELECT job, run_date, grp, place // 25 AS batch_no, (place % 25)::INTEGER AS item_no, fixture_id, channel FROM placed
