WITH RECURSIVE
own AS (SELECT DISTINCT layer_id, map_mode, code, a, b FROM keyed JOIN edges USING (feature_id)),
links AS (
    SELECT DISTINCT layer_id, map_mode, one.code, other.code AS neighbour
    FROM own one JOIN own other USING (layer_id, map_mode, a, b) WHERE one.code <> other.code
),
reach(map_id, code, hops, nearest_code) USING KEY (map_id, code) AS (
    SELECT map_id, code, 0::BIGINT, code FROM selected
    UNION ALL
    SELECT r.map_id, l.neighbour, r.hops + 1, min(r.nearest_code)
    FROM reach r JOIN map_requests USING (map_id) JOIN links l USING (layer_id, map_mode, code)
    WHERE NOT EXISTS (FROM recurring.reach k WHERE k.map_id = r.map_id AND k.code = l.neighbour)
    GROUP BY r.map_id, l.neighbour, r.hops
)
SELECT map_id, code, hops, nearest_code FROM map_zones LEFT JOIN reach USING (map_id, code)
WHERE map_id IN (SELECT map_id FROM selected)
