-- uses: route_listings, parse_air_times, parse_lookup_responses
WITH known AS (
    FROM team_aliases WHERE target_name IS NOT NULL
), sided AS MATERIALIZED (
    SELECT r.*, t.air_date,
        EXISTS (FROM known k WHERE k.grp = r.grp AND k.source_name = r.home_name) AS knows_home,
        EXISTS (FROM known k WHERE k.grp = r.grp AND k.source_name = r.away_name) AS knows_away
    FROM route_listings r JOIN parse_air_times t ON t.seq = r.seq AND t.status = 'ok'
    WHERE r.away_name IS NOT NULL
), patterns AS MATERIALIZED (
    SELECT DISTINCT s.grp, s.seq,
        c.target_name || '_' || s.air_date || '_' || if(knows_home, k.target_name || '_vs_', '') AS head,
        if(knows_home, '', '_vs_' || k.target_name) AS tail
    FROM sided s
    JOIN comp_aliases c ON c.grp = s.grp AND c.source_name = s.comp
    JOIN known k ON k.grp = s.grp AND k.source_name = if(knows_home, s.home_name, s.away_name)
    WHERE knows_home != knows_away
), gaps AS MATERIALIZED (
    SELECT head, tail, fixture_id, lookup_key[length(head) + 1 : length(lookup_key) - length(tail)] AS team
    FROM (SELECT DISTINCT head, tail FROM patterns)
    JOIN parse_lookup_responses ON starts_with(lookup_key, head) AND ends_with(lookup_key, tail)
    WHERE is_current AND status = 'live' AND length(lookup_key) > length(head) + length(tail)
), fitting AS (
    SELECT grp, seq, count(DISTINCT fixture_id) AS n, min(fixture_id) AS least_id, min(team) AS least_team
    FROM patterns JOIN gaps USING (head, tail) GROUP BY grp, seq
)
SELECT grp, seq, air_date, if(knows_home, 'away', 'home') AS side, if(knows_home, away_name, home_name) AS name,
    coalesce(n, 0) AS fixtures, if(n = 1, least_id, NULL) AS fixture_id, if(n = 1, least_team, NULL) AS team
FROM sided LEFT JOIN fitting USING (grp, seq)
WHERE knows_home != knows_away
