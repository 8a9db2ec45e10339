-- uses: logged_entries, import_snapshot_archive, parse_lookup_responses
WITH traced AS (
    SELECT DISTINCT f.*, coalesce(a.comp, 'nan') || '_' || a.air_date || '_' || a.home || '_vs_' || a.away AS lookup_key
    FROM (SELECT logged_at::DATE AS failed_on, channel, home, away FROM logged_entries WHERE code IS NOT NULL) f
    LEFT JOIN import_snapshot_archive a ON a.channel = f.channel AND a.home = f.home AND a.away = f.away
        AND a.snapshot_date BETWEEN f.failed_on - 2 AND f.failed_on AND a.air_date >= f.failed_on
), answers AS (
    SELECT DISTINCT lookup_key, fixture_id, status FROM parse_lookup_responses WHERE is_current
)
SELECT t.*, p.fixture_id, CASE
    WHEN t.lookup_key IS NULL THEN 'untraced'
    WHEN EXISTS (FROM broadcast_links l WHERE l.fixture_id = p.fixture_id AND l.channel = t.channel) THEN 'present'
    WHEN p.fixture_id IS NOT NULL THEN 'recovered'
    WHEN t.lookup_key NOT IN (SELECT lookup_key FROM lookup_responses) THEN 'unanswered'
    WHEN t.lookup_key IN (SELECT lookup_key FROM answers WHERE status = 'postponed') THEN 'postponed'
    ELSE 'failing'
END AS status
FROM traced t LEFT JOIN answers p ON p.lookup_key = t.lookup_key AND p.status = 'live'
