-- uses: resolve_snapshots, parse_air_times
WITH slots AS (
    SELECT DISTINCT snapshot_date, channel, home, away, air_at FROM resolve_snapshots JOIN parse_air_times USING (seq)
)
SELECT a.*, count(*) AS clashes, min(abs(date_diff('minute', a.air_at, b.air_at)))::INTEGER AS nearest_minutes
FROM slots a
JOIN slots b ON a.snapshot_date = b.snapshot_date AND a.channel = b.channel
WHERE abs(date_diff('minute', a.air_at, b.air_at)) < 60 AND a.home != b.home AND a.away != b.away
GROUP BY ALL
