SELECT ts::DATE AS day, vin, count(*) AS n_rows, count(soc) AS n_soc, min(ts) AS first_ts,
       max(ts) AS last_ts, 1::BIGINT AS n_files
FROM messages WHERE ts::DATE = (SELECT max(received_at)::DATE - 1 FROM telemetry_messages)
GROUP BY ALL
