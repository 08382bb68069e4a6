WITH chosen AS (
    SELECT map_id, n_features,
           CASE quick_action WHEN 'all' THEN true WHEN 'none' THEN false
                WHEN 'invert' THEN origin IS NULL ELSE origin IS NOT NULL END AS is_selected
    FROM map_zones LEFT JOIN resolved USING (map_id, code)
)
SELECT map_id, count(n_features) AS n_zones, count(*) FILTER (is_selected) AS n_selected,
       coalesce(sum(n_features) FILTER (is_selected), 0)::BIGINT AS n_present_features,
       if(n_selected > 0, n_selected / n_zones * 100, NULL) AS coverage_pct,
       CASE WHEN n_selected = 0 THEN NULL WHEN map_mode = 'postal' THEN 'carte_codes_postaux.svg'
            ELSE 'carte_départements.svg' END AS file_name
FROM map_requests LEFT JOIN chosen USING (map_id) GROUP BY map_id, map_mode
