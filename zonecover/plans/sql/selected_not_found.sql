SELECT DISTINCT map_id, code, list_position(manual_picks, code)::BIGINT AS position
FROM (SELECT *, unnest(manual_picks) AS code FROM map_requests)
ANTI JOIN zones USING (layer_id, map_mode, code)
WHERE code IS NOT NULL
