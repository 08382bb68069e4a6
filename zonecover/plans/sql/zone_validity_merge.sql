SELECT territory_id, code, arg_min(layer_id, edition_no) AS first_layer_id,
       min(published_on) AS valid_from, arg_max_null(next_published_on, edition_no) AS valid_to,
       count(*) AS n_editions
FROM (
    SELECT *, edition_no - row_number() OVER (PARTITION BY territory_id, code ORDER BY edition_no)
                  AS run
    FROM editions JOIN zones USING (layer_id) WHERE map_mode = 'postal'
)
GROUP BY territory_id, code, run
