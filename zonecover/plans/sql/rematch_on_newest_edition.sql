SELECT map_id, code, newest_layer_id, if(in_own, 'lost', 'gained') AS effect
FROM (
    SELECT c.map_id, c.code, n.layer_id AS newest_layer_id,
           EXISTS (FROM zones z WHERE z.layer_id = c.layer_id AND z.map_mode = c.map_mode
                                  AND z.code = c.code) AS in_own,
           EXISTS (FROM zones z WHERE z.layer_id = n.layer_id AND z.map_mode = c.map_mode
                                  AND z.code = c.code) AS in_newest
    FROM codes c JOIN zone_layers l USING (layer_id)
    JOIN editions n ON n.territory_id = l.territory_id AND n.next_published_on IS NULL
)
WHERE in_own <> in_newest
