-- uses: resolve_snapshots, parse_air_times
WITH steps AS (
    SELECT snapshot_date AS later_day, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier_day
    FROM (SELECT DISTINCT snapshot_date FROM raw_listings) QUALIFY earlier_day IS NOT NULL
), timed AS (
    SELECT s.*, t.air_at::TIME AS clock FROM resolve_snapshots s JOIN parse_air_times t USING (seq)
), pairs AS (
    SELECT coalesce(o.grp, n.grp) AS grp, coalesce(o.later_day, n.later_day) AS snapshot_date,
        coalesce(o.channel, n.channel) AS channel, coalesce(o.comp, n.comp) AS comp,
        coalesce(o.home, n.home) AS home, coalesce(o.away, n.away) AS away,
        CASE
            WHEN o.grp IS NULL THEN 'new'
            WHEN n.grp IS NULL AND o.air_date < o.later_day THEN 'aired'
            WHEN n.grp IS NULL THEN 'withdrawn'
            WHEN o.air_date != n.air_date AND o.air_date < o.later_day THEN 'next_airing'
            WHEN o.air_date != n.air_date THEN 'date_changed'
            WHEN o.clock != n.clock THEN 'time_changed'
        END AS change_kind,
        o.air_date AS old_date, n.air_date AS new_date, o.time_text AS old_time, n.time_text AS new_time
    FROM (FROM timed JOIN steps ON snapshot_date = earlier_day) o
    FULL JOIN (FROM timed JOIN steps ON snapshot_date = later_day) n
        ON o.later_day = n.later_day AND o.grp = n.grp AND o.channel = n.channel
        AND o.comp IS NOT DISTINCT FROM n.comp AND o.home = n.home AND o.away = n.away
)
SELECT * FROM pairs WHERE change_kind IS NOT NULL
