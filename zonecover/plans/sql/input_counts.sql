SELECT (SELECT count(*) FROM bundle_files) AS n_files,
       (SELECT count(*) FROM zone_features) AS n_features,
       (SELECT count(*) FROM request_rows) AS n_rows
