SELECT vin, max(ts) AS last_ts, arg_max(event_id, age) AS last_event_id, arg_max(soc, age) AS soc,
       arg_max(odometer_km, age) AS odometer_km, arg_max(charging, age) AS charging,
       arg_max(lat, age) FILTER (lon IS NOT NULL) AS lat,
       arg_max(lon, age) FILTER (lat IS NOT NULL) AS lon
FROM (SELECT *, row_number() OVER (ORDER BY ts, event_id) AS age FROM messages) GROUP BY vin
