-- Raw listings with their home and away names.
SELECT * EXCLUDE (title, cut),
    CASE WHEN cut > 0 THEN left(title, cut - 1) ELSE title END AS home_name,
    CASE WHEN cut > 0 THEN substr(title, cut + 3) END AS away_name
FROM (SELECT *, replace(teams, ' vs. ', ' - ') AS title, strpos(title, ' - ') AS cut FROM raw_listings)
