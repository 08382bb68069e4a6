SELECT map_id, code, n_features
FROM map_zones SEMI JOIN request_rows USING (map_id) ANTI JOIN selected USING (map_id, code)
