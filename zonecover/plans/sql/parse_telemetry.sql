SELECT event_id, vin, ts, object IS NOT NULL AS payload_ok,
       soc, odometer_km, speed_kmh, power_kw, charging, temp_c, lat, lon
FROM messages
