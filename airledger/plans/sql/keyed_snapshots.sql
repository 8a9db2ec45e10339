-- Snapshot rows with their search key.
-- uses: resolve_snapshots
SELECT *, coalesce(comp, 'nan') || '_' || air_date || '_' || home || '_vs_' || away AS lookup_key
FROM resolve_snapshots
