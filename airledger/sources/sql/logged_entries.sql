-- The distinct readable audit entries. An addition has no code.
WITH messages AS (
    SELECT stamp_text, try_strptime(stamp_text, '%Y-%m-%d %H:%M:%S') AS logged_at, unnest(regexp_extract(
        message, '(?s)^\*\*\* (.*) (?:added\.|cannot be found\. Error Code: ([A-Z]) \*\*\*)$', ['body', 'code']
    ))
    FROM (SELECT DISTINCT * FROM audit_entries)
), entries AS (
    SELECT logged_at, nullif(code, '') AS code, unnest(regexp_extract(body, '(?s)^(.*) on (.*)$', ['teams', 'channel']))
    FROM messages WHERE strftime(logged_at, '%Y-%m-%d %H:%M:%S') = stamp_text
)
SELECT logged_at, code, channel, left(teams, cut - 1) AS home, substr(teams, cut + 4) AS away
FROM (SELECT *, strpos(teams, ' vs ') AS cut FROM entries) WHERE cut > 0
