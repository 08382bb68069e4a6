SELECT DISTINCT vin, ts, payload FROM accepted
