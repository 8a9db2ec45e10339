SELECT snapshot_date, row_number() OVER (PARTITION BY snapshot_date ORDER BY seq) - 1 AS row_no,
    nullif(date_text, '') AS date_text, nullif(time_text, '') AS time_text, nullif(sport, '') AS sport,
    nullif(teams, '') AS teams, nullif(comp, '') AS comp, nullif(channel, '') AS channel
FROM raw_listings
