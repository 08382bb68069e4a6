WITH wanted AS (
    SELECT layer_id, map_mode, code FROM asked
    UNION SELECT layer_id, map_mode, unnest(manual_picks) FROM map_requests
    UNION SELECT layer_id, i.map_mode, code
    FROM list_items i JOIN spellings s ON s.text = i.item AND s.map_mode = i.map_mode
)
SELECT layer_id, map_mode, code, count(*) AS n_features, sum(population)::BIGINT AS population
FROM keyed SEMI JOIN map_requests USING (layer_id, map_mode)
ANTI JOIN wanted USING (layer_id, map_mode, code)
WHERE code IS NOT NULL GROUP BY ALL
