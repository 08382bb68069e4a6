SELECT *, row_number() OVER (PARTITION BY layer_id, map_mode
                             ORDER BY n_accounts DESC, n_rows DESC, code) AS position
FROM (
    SELECT layer_id, map_mode, code, count(DISTINCT account_id) AS n_accounts,
           count(DISTINCT map_id) AS n_maps, count(*) AS n_rows
    FROM asked JOIN zones USING (layer_id, map_mode, code) GROUP BY ALL
)
QUALIFY position <= 10
