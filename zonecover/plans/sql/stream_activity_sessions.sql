WITH marked AS (
    SELECT *, if(ts < lag(ts) OVER (PARTITION BY vin ORDER BY ts) + INTERVAL 30 MINUTE, 0, 1)
                  AS opens
    FROM messages
)
SELECT vin, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_messages
FROM (SELECT *, sum(opens) OVER (PARTITION BY vin ORDER BY ts) AS session FROM marked)
GROUP BY vin, session
