SELECT event_id, reason, reason = 'bad_payload' AS landed, count(*) AS n_deliveries,
       vin, received_at, payload
FROM (
    SELECT *, CASE WHEN coalesce(vin, '') = '' THEN 'no_vin'
                   WHEN NOT regexp_full_match(vin, '[A-Z0-9]{17}') THEN 'bad_vin'
                   WHEN ts IS NULL THEN 'no_ts'
                   WHEN object IS NULL THEN 'bad_payload' END AS reason
    FROM deliveries
)
WHERE reason IS NOT NULL GROUP BY ALL
