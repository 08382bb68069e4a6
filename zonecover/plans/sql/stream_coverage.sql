WITH grown AS (
    SELECT map_id, code, min(imported_at) AS first_asked
    FROM asked JOIN zones USING (layer_id, map_mode, code) GROUP BY ALL
)
SELECT map_id, n_rows, count(code) AS n_selected,
       nullif(n_selected, 0) / any_value(n_zones) * 100 AS coverage_pct,
       max(first_asked) AS grown_at
FROM (SELECT map_id, count(*) AS n_rows FROM request_rows GROUP BY ALL)
JOIN map_requests USING (map_id)
LEFT JOIN zone_totals USING (layer_id, map_mode) LEFT JOIN grown USING (map_id)
GROUP BY map_id, n_rows
