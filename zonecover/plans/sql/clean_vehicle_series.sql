WITH cleaned AS (
    SELECT vin, ts, event_id, sound_soc AS soc, sound_odometer_km AS odometer_km,
           if(speed_kmh BETWEEN 0 AND 300, speed_kmh, NULL) AS speed_kmh, power_kw, charging,
           if(temp_c BETWEEN -60 AND 70, temp_c, NULL) AS temp_c,
           if(has_fix, lat, NULL) AS lat, if(has_fix, lon, NULL) AS lon, n_given
    FROM (SELECT *, abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0) AS has_fix,
                 list_count([soc, odometer_km, speed_kmh, temp_c, lat, lon]) AS n_given
          FROM readings)
)
SELECT * EXCLUDE (n_given),
       n_given - list_count([soc, odometer_km, speed_kmh, temp_c, lat, lon]) AS n_removed
FROM cleaned
