SELECT listing_id, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
       count(DISTINCT scraped_at) AS n_sightings,
       arg_max_null(site_name, scraped_at) AS site_name,
       arg_max_null(lower(trim(make, ' ')), scraped_at) AS make,
       arg_max_null(lower(trim(model_name, ' ')), scraped_at) AS model_name,
       arg_max_null(odometer_km, scraped_at) AS odometer_km,
       arg_max_null(price_eur, scraped_at) AS price_eur,
       arg_max(soh_pct, scraped_at) FILTER (soh_pct > 0 AND soh_pct <= 100) AS soh_pct
FROM battery_listings GROUP BY listing_id
