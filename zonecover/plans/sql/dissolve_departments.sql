WITH shapes AS (
    SELECT layer_id, dep, min(feature_id) AS feature_id FROM zone_features
    WHERE dep IS NOT NULL AND len(geom.rings) > 0 GROUP BY layer_id, dep, geom.rings
),
outline AS (
    SELECT layer_id, dep, length FROM shapes JOIN edges USING (feature_id)
    GROUP BY layer_id, dep, a, b, length HAVING count(*) % 2 = 1
)
SELECT layer_id, dep, n_shapes, area, count(length) AS n_edges,
       coalesce(sum(length), 0) AS perimeter
FROM (SELECT layer_id, dep, count(*) AS n_shapes, sum(abs(signed_area)) AS area
      FROM shapes JOIN areas USING (feature_id) GROUP BY ALL)
LEFT JOIN outline USING (layer_id, dep) GROUP BY ALL
