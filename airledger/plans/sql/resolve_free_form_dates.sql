-- uses: route_listings, parse_air_times
WITH tidied AS (
    SELECT seq, time_text,
        regexp_replace(lower(trim(regexp_replace(date_text, '[\s\pZ]+', ' ', 'g'))),
            '^(mon(day)?|tue(sday)?|wed(nesday)?|thu(rsday)?|fri(day)?|sat(urday)?|sun(day)?)\.?,? ', '') AS heading,
        lower(trim(regexp_replace(time_text, '[\s\pZ]+', ' ', 'g'))) AS clock
    FROM raw_listings
), freely_dated AS MATERIALIZED (
    SELECT seq, time_text, try_strptime(
        regexp_replace(regexp_replace(heading, '(\d)(st|nd|rd|th)( of)?', '\1'), '([a-z])\.', '\1') || ' 2025',
        ['%d %B %Y', '%d %b %Y', '%B %d %Y', '%b %d %Y', '%d.%m. %Y', '%m/%d %Y', '%d/%m %Y', '%m-%d %Y', '%d-%m %Y']
    )::DATE AS air_date
    FROM tidied
    WHERE regexp_full_match(clock, '(0?[1-9]|1[0-2])(:[0-5]\d){0,2} ?[ap]\.?m\.?')
        OR regexp_full_match(clock, '([01]?\d|2[0-3])[:h][0-5]\d(:[0-5]\d)?')
), translated AS MATERIALIZED (
    SELECT r.grp, r.snapshot_date, r.seq, d.air_date, d.time_text, r.sport, ch.target_name AS channel,
        c.target_name AS comp, h.target_name AS home, a.target_name AS away, t.status = 'bad' AS free_form
    FROM route_listings r
    JOIN freely_dated d ON d.seq = r.seq AND d.air_date IS NOT NULL
    JOIN parse_air_times t ON t.seq = r.seq
    LEFT JOIN channel_aliases ch ON ch.source_name = r.channel
    LEFT JOIN comp_aliases c ON c.grp = r.grp AND c.source_name = r.comp
    LEFT JOIN team_aliases h ON h.grp = r.grp AND h.source_name = r.home_name
    LEFT JOIN team_aliases a ON a.grp = r.grp AND a.source_name = r.away_name
)
SELECT * FROM translated
WHERE channel || home || away IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY grp, snapshot_date, channel, comp, home, away ORDER BY air_date, seq) = 1
