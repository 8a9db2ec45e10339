-- uses: alias_rows
WITH aliases AS (
    SELECT *, count(*) AS copies, count(target_name) OVER (PARTITION BY kind, grp, source_name) AS targets,
        grp IN (SELECT grp FROM team_aliases) AS has_teams
    FROM alias_rows GROUP BY kind, grp, source_name, target_name
), issues AS (
    SELECT kind, grp, source_name, target_name, unnest([
        CASE WHEN source_name IS NULL THEN 'null_source' END,
        CASE WHEN target_name IS NULL THEN 'null_target' END,
        CASE WHEN copies > 1 THEN 'repeated' END,
        CASE WHEN source_name IS NOT NULL AND targets > 1 THEN 'ambiguous' END,
        CASE WHEN source_name != trim(source_name, ' ') OR target_name != trim(target_name, ' ') THEN 'outer_space' END,
        CASE WHEN contains(concat_ws('|', source_name, target_name), '  ') THEN 'double_space' END,
        CASE WHEN regexp_matches(concat_ws('|', source_name, target_name), '[\x{C2}-\x{DF}][\x{80}-\x{BF}]')
            THEN 'mojibake' END,
        CASE WHEN kind = 'comp' AND NOT has_teams THEN 'no_teams' END
    ]) AS issue, copies
    FROM aliases
)
SELECT * FROM issues WHERE issue IS NOT NULL
