-- Each day resolved twice: with the edits made before it began ('as_of'), and with all of them ('final').
-- uses: alias_changes, listing_sides, parse_air_times
WITH cutoffs AS (
    SELECT 'as_of' AS version, snapshot_date, snapshot_date::TIMESTAMP AS cutoff FROM raw_listings
    UNION SELECT 'final', snapshot_date, 'infinity'::TIMESTAMP FROM raw_listings
), in_force AS (
    SELECT version, snapshot_date, kind, grp, source_name, target_name
    FROM cutoffs JOIN alias_changes ON coalesce(edited_at, '-infinity'::TIMESTAMP) < cutoff
    QUALIFY edit_op = 'add' AND row_number() OVER (
        PARTITION BY version, snapshot_date, kind, grp, source_name, target_name
        ORDER BY edited_at DESC NULLS LAST, edit_id DESC
    ) = 1
), routed AS MATERIALIZED (
    SELECT c.version, c.grp, l.*, t.air_date, c.target_name
    FROM listing_sides l
    JOIN parse_air_times t ON t.seq = l.seq AND t.status = 'ok'
    JOIN in_force c ON c.kind = 'comp' AND c.snapshot_date = l.snapshot_date AND c.source_name = l.comp
    WHERE contains(l.sport, CASE WHEN contains(c.grp, 'Football') THEN 'Football' ELSE c.grp END)
), named AS MATERIALIZED (
    SELECT r.version, r.grp, r.snapshot_date, r.seq, r.air_date, r.time_text, r.sport,
        ch.target_name AS channel, r.target_name AS comp, h.target_name AS home, a.target_name AS away
    FROM routed r
    LEFT JOIN in_force ch ON ch.version = r.version AND ch.snapshot_date = r.snapshot_date
        AND ch.kind = 'channel' AND ch.source_name = r.channel
    LEFT JOIN in_force h ON h.version = r.version AND h.snapshot_date = r.snapshot_date
        AND h.kind = 'team' AND h.grp = r.grp AND h.source_name = r.home_name
    LEFT JOIN in_force a ON a.version = r.version AND a.snapshot_date = r.snapshot_date
        AND a.kind = 'team' AND a.grp = r.grp AND a.source_name = r.away_name
)
SELECT * FROM named
WHERE channel IS NOT NULL AND home IS NOT NULL AND away IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY version, grp, snapshot_date, channel, comp, home, away
    ORDER BY air_date, seq) = 1
