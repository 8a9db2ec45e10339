-- Each channel's distinct entries, with their number.
-- uses: parse_air_times
SELECT channel, air_at, teams, count(*) OVER (PARTITION BY channel) AS size
FROM raw_listings JOIN parse_air_times USING (seq)
WHERE teams IS NOT NULL AND status = 'ok'
GROUP BY channel, air_at, teams
