-- uses: channel_schedules, simulcast_channel_pairs
WITH RECURSIVE edges AS (
    SELECT channel_a AS channel, channel_b AS other, size_b AS other_size FROM simulcast_channel_pairs
    UNION ALL SELECT channel_b, channel_a, size_a FROM simulcast_channel_pairs
), reach AS (
    FROM edges
    UNION
    SELECT r.channel, e.other, e.other_size FROM reach r JOIN edges e ON e.channel = r.other
), members AS (
    SELECT channel, first(other ORDER BY other_size DESC, other) AS lead_channel, count(*) AS network_size
    FROM reach GROUP BY channel
)
SELECT m.*, count(*) AS schedule_size, count(*) - count(l.channel) AS extra_entries
FROM members m
JOIN channel_schedules s ON s.channel = m.channel
LEFT JOIN channel_schedules l ON l.channel = m.lead_channel AND l.air_at = s.air_at AND l.teams = s.teams
GROUP BY ALL
