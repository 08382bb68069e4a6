SELECT coalesce(make, 'unknown') AS make, field_name,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS json_type,
       count(*) AS n_messages, count(DISTINCT vin) AS n_vehicles,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (
    SELECT event_id, vin, received_at, key AS field_name, arg_max(type, id) AS kind
    FROM messages, json_each(object) GROUP BY ALL
)
LEFT JOIN vehicles USING (vin) GROUP BY ALL
