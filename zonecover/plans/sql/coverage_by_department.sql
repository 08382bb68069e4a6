SELECT map_id, dep, count(DISTINCT code) AS n_zones,
       count(DISTINCT code) FILTER (present) AS n_selected,
       n_selected / n_zones * 100 AS coverage_pct
FROM flagged WHERE map_mode = 'postal' AND code IS NOT NULL AND dep IS NOT NULL
GROUP BY map_id, dep
