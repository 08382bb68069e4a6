WITH stated AS (
    SELECT *, CASE WHEN charging THEN 'charging'
                   WHEN speed_kmh > 0 AND speed_kmh <= 300 THEN 'driving'
                   WHEN speed_kmh = 0 THEN 'parked' END AS state
    FROM readings
),
marked AS (
    SELECT *, if(state = lag(state) OVER w AND ts <= lag(ts) OVER w + INTERVAL 30 MINUTE, 0, 1)
                  AS opens
    FROM stated WHERE state IS NOT NULL WINDOW w AS (PARTITION BY vin ORDER BY ts)
)
SELECT vin, phase_no, state, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_readings,
       arg_min(sound_soc, ts) AS soc_start, arg_max(sound_soc, ts) AS soc_end
FROM (SELECT *, sum(opens) OVER (PARTITION BY vin ORDER BY ts)::BIGINT AS phase_no FROM marked)
GROUP BY ALL
