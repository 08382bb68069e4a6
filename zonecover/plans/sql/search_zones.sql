SELECT map_id, code, position, position <= 5 AS is_default FROM searched
