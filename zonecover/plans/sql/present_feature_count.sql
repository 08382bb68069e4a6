SELECT map_id, count(*) FILTER (present) AS n_present_features,
       count(DISTINCT code) FILTER (present) AS n_present_zones
FROM flagged GROUP BY ALL
