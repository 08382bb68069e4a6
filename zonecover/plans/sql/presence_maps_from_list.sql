WITH listed AS (
    SELECT map_id, s.code, min(pos) AS pos, any_value(z.n_features) AS n_features
    FROM list_items i JOIN spellings s ON s.text = i.item AND s.map_mode = i.map_mode
    LEFT JOIN zones z ON z.layer_id = i.layer_id AND z.map_mode = i.map_mode AND z.code = s.code
    GROUP BY ALL
),
counted AS (
    SELECT map_id, coalesce(any_value(n_zones), 0) AS n_zones, count(code) AS n_codes,
           count(n_features) AS n_matched,
           coalesce(sum(n_features), 0)::BIGINT AS n_present_features,
           coalesce(string_agg(code, ', ' ORDER BY pos) FILTER (n_features IS NULL), '')
               AS unknown_codes
    FROM map_requests LEFT JOIN zone_totals USING (layer_id, map_mode)
    LEFT JOIN listed USING (map_id)
    WHERE zone_list IS NOT NULL GROUP BY map_id
)
SELECT *, if(n_matched > 0, 'drawn', 'no_match') AS status,
       if(n_matched > 0, n_matched / n_zones * 100, NULL) AS coverage_pct
FROM counted
