SELECT map_id, people AS population, people / nullif(all_people, 0) * 100 AS population_pct,
       land / nullif(all_land, 0) * 100 AS area_pct
FROM (
    SELECT map_id, coalesce(sum(population) FILTER (present), 0)::BIGINT AS people,
           coalesce(sum(abs(signed_area)) FILTER (present), 0) AS land,
           sum(population) AS all_people, sum(abs(signed_area)) AS all_land
    FROM maps_with_rows LEFT JOIN flagged USING (map_id) LEFT JOIN areas USING (feature_id)
    GROUP BY map_id
)
