SELECT * FROM (
    SELECT feature_id, layer_id, unnest([
        if(coalesce(len(geom.rings), 0) = 0, 'no_shape', NULL),
        if(list_bool_or([r[1] <> r[-1] FOR r IN geom.rings]), 'open_ring', NULL),
        if(list_bool_or([len(r) < 4 FOR r IN geom.rings]), 'short_ring', NULL),
        if(list_bool_or([list_bool_or([r[i] = r[i + 1] FOR i IN range(1, len(r))])
                         FOR r IN geom.rings]), 'repeated_point', NULL),
        if(signed_area > 0, 'reversed', NULL),
        if(len(geom.rings) > 0 AND feature_id > first_id, 'duplicate', NULL)
    ]) AS problem
    FROM (SELECT *, min(feature_id) OVER (PARTITION BY layer_id, geom.rings) AS first_id
          FROM zone_features LEFT JOIN areas USING (feature_id))
) WHERE problem IS NOT NULL
