-- uses: channel_schedules
SELECT a.channel AS channel_a, b.channel AS channel_b, a.size AS size_a, b.size AS size_b, count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM channel_schedules a
JOIN channel_schedules b ON a.air_at = b.air_at AND a.teams = b.teams AND a.channel < b.channel
WHERE a.size >= 10 AND b.size >= 10
GROUP BY a.channel, b.channel, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
