SELECT vin, ts AS silent_from, lead(ts) OVER (PARTITION BY vin ORDER BY ts) AS silent_until,
       epoch(coalesce(silent_until, max(ts) OVER ()) - ts) / 3600 AS silent_hours
FROM readings QUALIFY silent_hours > 12
