SELECT listing_id, scraped_at::DATE - registered_on AS age_days, odometer_km, soh_pct
FROM (SELECT DISTINCT ON (listing_id) * FROM battery_listings ORDER BY scraped_at DESC)
WHERE soh_pct > 0 AND soh_pct <= 100 AND age_days IS NOT NULL AND odometer_km IS NOT NULL
