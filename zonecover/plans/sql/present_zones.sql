SELECT map_id, code FROM selected
