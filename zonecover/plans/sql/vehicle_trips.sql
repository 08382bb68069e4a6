WITH marked AS (
    SELECT *, if(ts <= lag(ts) OVER (PARTITION BY vin ORDER BY ts) + INTERVAL 15 MINUTE, 0, 1)
                  AS opens
    FROM readings WHERE speed_kmh > 0 AND speed_kmh <= 300
)
SELECT vin, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_readings,
       max(speed_kmh) AS top_speed_kmh,
       max(sound_odometer_km) - min(sound_odometer_km) AS distance_km
FROM (SELECT *, sum(opens) OVER (PARTITION BY vin ORDER BY ts) AS trip FROM marked)
GROUP BY vin, trip
