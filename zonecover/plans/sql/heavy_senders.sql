SELECT received_at::DATE AS day, vin, sum(count(*)) OVER (PARTITION BY day)::BIGINT AS n_total,
       count(*) AS n_estimate
FROM accepted GROUP BY day, vin QUALIFY n_estimate * 100 >= n_total
