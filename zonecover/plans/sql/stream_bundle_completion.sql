SELECT upload_id, stem, sum(n)::BIGINT AS n_files, min(arrived) AS started_at,
       if(count(*) = 3, max(arrived), NULL) AS completed_at
FROM (
    SELECT upload_id, stem, extension, count(*) AS n, min(uploaded_at) AS arrived
    FROM components WHERE extension IN ('.shp', '.shx', '.dbf') GROUP BY ALL
)
GROUP BY ALL
