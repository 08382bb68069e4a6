WITH days AS (
    SELECT vin, ts::DATE AS day, count(*) AS n_readings,
           min(soc) FILTER (soc BETWEEN 0 AND 100) AS soc_min,
           max(soc) FILTER (soc BETWEEN 0 AND 100) AS soc_max,
           max(max(odometer_km) FILTER (odometer_km > 0)) OVER (PARTITION BY vin ORDER BY day)
               AS odometer_km
    FROM (FROM merged QUALIFY event_id = max(event_id) OVER (PARTITION BY vin, ts))
    GROUP BY vin, day
)
SELECT *, odometer_km - lag(odometer_km) OVER (PARTITION BY vin ORDER BY day) AS distance_km
FROM days
