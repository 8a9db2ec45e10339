-- The listed aliases, as additions without a time, and the valid edits.
-- uses: alias_rows
SELECT *, NULL::BIGINT AS edit_id, NULL::TIMESTAMP AS edited_at, 'add' AS edit_op
FROM alias_rows WHERE source_name IS NOT NULL
UNION
SELECT alias_kind, CASE WHEN alias_kind != 'channel' THEN grp END, source_name, target_name, edit_id, edited_at, edit_op
FROM alias_edits
WHERE edit_op IN ('add', 'remove') AND source_name IS NOT NULL
    AND (alias_kind = 'channel' OR (alias_kind IN ('comp', 'team') AND grp IS NOT NULL))
