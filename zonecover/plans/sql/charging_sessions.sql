WITH marked AS (
    SELECT *, if(lag(charging) OVER w AND ts <= lag(ts) OVER w + INTERVAL 30 MINUTE, 0, 1) AS opens
    FROM readings WHERE charging IS NOT NULL WINDOW w AS (PARTITION BY vin ORDER BY ts)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY vin ORDER BY ts) AS session FROM marked WHERE charging
)
SELECT vin, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_readings,
       arg_max(sound_soc, ts) - arg_min(sound_soc, ts) AS soc_gain, max(power_kw) AS peak_kw,
       sum(energy) AS energy_kwh
FROM (
    SELECT *, (power_kw + lag(power_kw) OVER w) / 2 * epoch(ts - lag(ts) OVER w) / 3600 AS energy
    FROM numbered WINDOW w AS (PARTITION BY vin, session, power_kw IS NULL ORDER BY ts)
)
GROUP BY vin, session
