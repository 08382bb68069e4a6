SELECT event_id, vin, ts::DATE AS day, ts, payload FROM accepted
