SELECT vin, count(event_id) AS n_messages, max(received_at) AS last_received,
       count(event_id) - count(*) FILTER (
           received_at >= activated_at AND received_at < coalesce(deactivated_at, 'infinity')
       ) AS n_inactive,
       CASE WHEN count(fleet_id) = 0 THEN 'unlisted' WHEN n_messages = 0 THEN 'silent'
            WHEN n_inactive > 0 THEN 'sends_while_inactive' ELSE 'ok' END AS status
FROM vehicles FULL JOIN messages USING (vin) GROUP BY vin
