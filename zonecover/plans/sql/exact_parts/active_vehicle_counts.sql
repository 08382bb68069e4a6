WITH active AS (SELECT ts::DATE AS day, vin FROM telemetry_history
                UNION SELECT ts::DATE, vin FROM accepted)
SELECT d.day, count(*) FILTER (a.day = d.day) AS n_day, count(DISTINCT vin) AS n_week
FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 6 AND d.day
GROUP BY d.day
