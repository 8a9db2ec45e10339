-- uses: alias_rows
SELECT kind, grp, nullif(source_name, '') AS source_name, nullif(target_name, '') AS target_name FROM alias_rows
