SELECT upload_id, stem, array_to_string(present, ', ') AS extensions,
       concat_ws(', ', if('.dbf' IN present, NULL, '.dbf'), if('.shp' IN present, NULL, '.shp'),
                 if('.shx' IN present, NULL, '.shx')) AS missing,
       missing = '' AS ok
FROM (SELECT upload_id, stem, list_sort(list(DISTINCT extension)) AS present
      FROM components GROUP BY ALL)
