SELECT *, if(n_matched > 0, n_matched / n_zones * 100, NULL) AS coverage_pct,
       printf('%.1f%%', coverage_pct) AS coverage_text, n_requested - n_matched AS n_unmatched
FROM (
    SELECT map_id, coalesce(n_zones, 0) AS n_zones,
           (SELECT count(*) FROM request_rows r WHERE r.map_id = m.map_id) AS n_rows,
           (SELECT count(*) FROM codes c WHERE c.map_id = m.map_id) AS n_requested,
           (SELECT count(*) FROM selected s WHERE s.map_id = m.map_id) AS n_matched,
           (SELECT count(*) FROM flagged f WHERE f.map_id = m.map_id AND present)
               AS n_present_features
    FROM maps_with_rows m LEFT JOIN zone_totals USING (layer_id, map_mode)
)
