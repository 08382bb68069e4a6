SELECT vin, grid_ts, max(ts) AS last_ts, arg_max(sound_soc, ts) AS soc,
       arg_max(odometer_km, ts) FILTER (odometer_km > 0) AS odometer_km,
       arg_max(charging, ts) AS charging
FROM (SELECT *, date_trunc('hour', ts) + to_hours(unnest(range(8))) AS grid_ts FROM readings)
WHERE ts <= grid_ts AND grid_ts < ts + INTERVAL 6 HOUR GROUP BY ALL
