-- The three alias tables as one.
SELECT 'channel' AS kind, NULL::VARCHAR AS grp, source_name, target_name FROM channel_aliases
UNION ALL SELECT 'comp', grp, source_name, target_name FROM comp_aliases
UNION ALL SELECT 'team', grp, source_name, target_name FROM team_aliases
