-- uses: alias_changes
SELECT * EXCLUDE (edit_op) FROM alias_changes
QUALIFY edit_op = 'add' AND row_number() OVER (
    PARTITION BY kind, grp, source_name, target_name ORDER BY edited_at DESC NULLS LAST, edit_id DESC
) = 1
