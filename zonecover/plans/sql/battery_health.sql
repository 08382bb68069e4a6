WITH intervals AS (
    SELECT vin, sound_soc - lag(sound_soc) OVER w AS gain,
           (power_kw + lag(power_kw) OVER w) / 2 * epoch(ts - lag(ts) OVER w) / 3600 AS energy
    FROM readings WINDOW w AS (PARTITION BY vin ORDER BY ts)
    QUALIFY charging AND lag(charging) OVER w AND ts <= lag(ts) OVER w + INTERVAL 30 MINUTE
        AND gain IS NOT NULL AND energy IS NOT NULL
)
SELECT vin, count(gain) AS n_intervals,
       if(round(sum(gain), 6) >= 10, 100 * sum(energy) / sum(gain), NULL) AS capacity_kwh,
       if(battery_kwh > 0, capacity_kwh / battery_kwh * 100, NULL) AS soh_pct
FROM vehicles LEFT JOIN intervals USING (vin) GROUP BY vin, battery_kwh
