SELECT ts::DATE AS day, vin, count(*) AS n_deliveries, count(DISTINCT event_id) AS n_messages,
       count(DISTINCT event_id) FILTER (received_at >= ts::DATE + INTERVAL 1 DAY) AS n_late,
       max(received_at) AS last_received
FROM accepted GROUP BY ALL
