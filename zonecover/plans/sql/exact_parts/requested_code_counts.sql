SELECT layer_id, map_mode, count(*) AS n_rows, count(DISTINCT code) AS n_codes,
       count(DISTINCT account_id) AS n_accounts
FROM asked GROUP BY ALL
