-- uses: listing_sides
SELECT DISTINCT a.grp, l.seq, l.snapshot_date, l.sport, l.channel, l.comp, l.home_name, l.away_name
FROM listing_sides l
JOIN comp_aliases a ON a.source_name = l.comp
WHERE contains(l.sport, CASE WHEN contains(a.grp, 'Football') THEN 'Football' ELSE a.grp END)
