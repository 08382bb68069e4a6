SELECT day, vin, count(*) FILTER (compacted) AS n_compacted,
       count(*) FILTER (NOT compacted) AS n_landed, bool_or(compacted)::BIGINT AS n_files
FROM (
    SELECT ts::DATE AS day, vin, day + INTERVAL 1 DAY AS midnight,
           received_at < midnight AND midnight <= (SELECT max(received_at) FROM telemetry_messages)
               AS compacted
    FROM messages
)
GROUP BY ALL
