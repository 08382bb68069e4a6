SELECT make, model_name, list([1, speed_kmh, temp_c, -100 * power_kw / speed_kmh]) AS samples
FROM readings JOIN vehicles USING (vin)
WHERE speed_kmh BETWEEN 10 AND 300 AND power_kw < 0 AND temp_c BETWEEN -60 AND 70
  AND make IS NOT NULL AND model_name IS NOT NULL
GROUP BY ALL
