WITH sizes AS (SELECT map_id, count(*) AS n FROM selected GROUP BY ALL HAVING n >= 5),
sized AS (SELECT * FROM selected JOIN sizes USING (map_id))
SELECT a.map_id AS map_a, b.map_id AS map_b, count(*) AS n_shared,
       n_shared / (a.n + b.n - n_shared) AS similarity
FROM sized a JOIN sized b USING (layer_id, map_mode, code) WHERE a.map_id < b.map_id
GROUP BY map_a, map_b, a.n, b.n HAVING similarity >= 0.8
