WITH parts AS (
    SELECT *,
        regexp_full_match(date_text,
            '((mon(day)?|tue(sday)?|wed(nesday)?|thu(rsday)?|fri(day)?|sat(urday)?|sun(day)?),? )?'
            || '(\d\d? [a-z]+|[a-z]+ \d\d?)', 'i') AS is_heading,
        regexp_extract(date_text, '\d+') || ' ' || regexp_extract(date_text, '([A-Za-z]+)( \d+)?$', 1) AS day_and_month,
        try_cast(regexp_extract(time_text, '^(\d\d?):[0-5]\d([AaPp][Mm])?$', 1) AS INTEGER) AS hours,
        try_cast(regexp_extract(time_text, ':(\d\d)', 1) AS INTEGER) AS minutes,
        upper(regexp_extract(time_text, '[A-Za-z]*$')) AS half
    FROM raw_listings
), timed AS (
    SELECT *,
        CASE WHEN is_heading THEN try_strptime(day_and_month || ' 2025', ['%d %B %Y', '%d %b %Y']) END
        + to_minutes(minutes + 60 * CASE
            WHEN half = '' AND hours <= 23 THEN hours
            WHEN half = 'AM' AND hours BETWEEN 1 AND 12 THEN hours % 12
            WHEN half = 'PM' AND hours BETWEEN 1 AND 12 THEN hours % 12 + 12
        END) AS air_at
    FROM parts
)
SELECT seq,
    CASE WHEN date_text IS NULL OR time_text IS NULL THEN 'missing'
        WHEN air_at IS NULL THEN 'bad' ELSE 'ok' END AS status,
    air_at, air_at::DATE AS air_date
FROM timed
