WITH inside AS (
    SELECT DISTINCT fleet_id, layer_id, code, event_id, vin, ts
    FROM telemetry_history JOIN vehicles USING (vin) JOIN keyed USING (layer_id)
    JOIN steps USING (feature_id)
    WHERE map_mode = 'postal' AND code IS NOT NULL AND (p.y > lat) <> (q.y > lat)
      AND ((q.x - p.x) * (lat - p.y) - (lon - p.x) * (q.y - p.y)) * sign(q.y - p.y) > 0
    GROUP BY fleet_id, layer_id, code, event_id, vin, ts, feature_id HAVING count(*) % 2 = 1
)
SELECT fleet_id, layer_id, code, count(*) AS n_points, count(DISTINCT vin) AS n_vehicles,
       max(ts) AS last_ts
FROM inside GROUP BY ALL
