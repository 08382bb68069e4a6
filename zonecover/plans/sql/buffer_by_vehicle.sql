SELECT vin, window_start, (place - 1) // 1000 AS batch_no, count(*) AS n_messages,
       arg_min(event_id, place) AS first_event_id, arg_max(event_id, place) AS last_event_id,
       count(*) = 1000 AS is_full
FROM (
    SELECT vin, event_id, time_bucket(INTERVAL 30 SECOND, received_at) AS window_start,
           row_number() OVER (PARTITION BY vin, window_start ORDER BY received_at, event_id)
               AS place
    FROM messages
)
GROUP BY ALL
