SELECT vin, ts::DATE AS day,
       count(*) FILTER (speed_kmh > 0 AND speed_kmh <= 300) / count(*) AS driving_share,
       count(*) FILTER (charging) / count(*) AS charging_share, avg(sound_soc) / 100 AS soc_level
FROM readings GROUP BY ALL HAVING soc_level IS NOT NULL
