SELECT map_id, code, first_row_id, n_rows,
       row_number() OVER (PARTITION BY map_id ORDER BY first_row_id) AS position
FROM codes
