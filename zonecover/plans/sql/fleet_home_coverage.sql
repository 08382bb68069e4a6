SELECT fleet_id, v.layer_id, count(*) AS n_vehicles, count(*) - count(s.code) AS n_no_code,
       count(s.code) - count(z.code) AS n_unknown, count(DISTINCT z.code) AS n_selected,
       coalesce(any_value(t.n_zones), 0) AS n_zones,
       nullif(n_selected, 0) / any_value(t.n_zones) * 100 AS coverage_pct
FROM vehicles v
LEFT JOIN (FROM spellings WHERE text NOT IN (SELECT mark FROM missing_marks)) s
    ON s.text = v.home_cp AND s.map_mode = 'postal'
LEFT JOIN zones z ON z.layer_id = v.layer_id AND z.map_mode = 'postal' AND z.code = s.code
LEFT JOIN zone_totals t ON t.layer_id = v.layer_id AND t.map_mode = 'postal'
WHERE v.layer_id IS NOT NULL GROUP BY fleet_id, v.layer_id
