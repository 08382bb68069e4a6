SELECT map_id, code, quick_action FROM map_zones
WHERE quick_action = 'all'
   OR quick_action = 'invert' AND NOT coalesce(list_contains(manual_picks, code), false)
