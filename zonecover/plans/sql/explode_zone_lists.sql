SELECT map_id, pos, item, code
FROM list_items i JOIN spellings s ON s.text = i.item AND s.map_mode = i.map_mode
