SELECT layer_id, count(DISTINCT feature_id) AS n_features, count(p) AS n_points,
       min(p.x) AS xmin, min(p.y) AS ymin, max(p.x) AS xmax, max(p.y) AS ymax
FROM zone_layers LEFT JOIN zone_features USING (layer_id) LEFT JOIN steps USING (feature_id)
GROUP BY ALL
