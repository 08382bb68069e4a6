SELECT *, row_number() OVER (PARTITION BY layer_id, map_mode ORDER BY code) AS position FROM zones
