SELECT day, vin, count(*) FILTER (NOT added) AS n_before, count(*) FILTER (added) AS n_added,
       count(added) AS n_after, count(soc) AS n_soc, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT ts::DATE AS day, vin FROM accepted)
LEFT JOIN (SELECT *, ts::DATE AS day FROM merged) USING (day, vin)
GROUP BY ALL
