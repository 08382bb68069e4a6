SELECT map_id, feature_id,
       if(present, coalesce(color_active, '#2ca25f'), coalesce(color_inactive, '#e0e0e0')) AS fill,
       'white' AS stroke, 0.3::DOUBLE AS stroke_width
FROM flagged WHERE map_id IN (SELECT map_id FROM selected)
