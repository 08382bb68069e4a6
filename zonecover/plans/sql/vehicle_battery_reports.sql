WITH intervals AS (
    SELECT vin, sound_soc - lag(sound_soc) OVER w AS gain,
           (power_kw + lag(power_kw) OVER w) / 2 * epoch(ts - lag(ts) OVER w) / 3600 AS energy
    FROM readings WINDOW w AS (PARTITION BY vin ORDER BY ts)
    QUALIFY charging AND lag(charging) OVER w AND ts <= lag(ts) OVER w + INTERVAL 30 MINUTE
        AND gain IS NOT NULL AND energy IS NOT NULL
),
capacities AS (
    SELECT vin, 100 * sum(energy) / sum(gain) AS capacity_kwh
    FROM intervals GROUP BY vin HAVING round(sum(gain), 6) >= 10
),
measured AS (
    SELECT vin, fleet_id, make, model_name,
           (SELECT max(odometer_km) FROM readings r WHERE r.vin = v.vin AND odometer_km > 0) AS km,
           if(battery_kwh > 0, capacity_kwh / battery_kwh * 100, NULL) AS health
    FROM vehicles v LEFT JOIN capacities USING (vin)
),
adverts AS (
    SELECT DISTINCT * FROM battery_listings
    QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY listing_id)
        AND soh_pct > 0 AND soh_pct <= 100
)
SELECT vin, fleet_id, km AS odometer_km, health AS soh_pct, count(listing_id) AS n_adverts,
       median(a.soh_pct) AS market_soh, median(price_eur) AS market_price
FROM measured m LEFT JOIN adverts a
    ON lower(trim(a.make, ' ')) = lower(trim(m.make, ' '))
    AND lower(trim(a.model_name, ' ')) = lower(trim(m.model_name, ' '))
    AND floor(a.odometer_km / 20000) = floor(km / 20000)
GROUP BY vin, fleet_id, km, health
