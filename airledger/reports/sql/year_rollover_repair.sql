-- uses: parse_air_times
WITH options AS (
    SELECT seq, snapshot_date, channel, air_date AS fixed_date,
        make_date(year(snapshot_date) + unnest([-1, 0, 1]), month(air_date), day(air_date)) AS repaired_date
    FROM raw_listings JOIN parse_air_times USING (seq) WHERE status = 'ok'
)
SELECT *, fixed_date < snapshot_date AND repaired_date >= snapshot_date AS now_upcoming
FROM options
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY abs(repaired_date - snapshot_date), repaired_date DESC) = 1
    AND repaired_date != fixed_date
