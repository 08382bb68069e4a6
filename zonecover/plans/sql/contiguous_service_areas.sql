WITH RECURSIVE
own AS (
    SELECT DISTINCT map_id, code, a, b FROM flagged JOIN edges USING (feature_id) WHERE present
),
links AS (
    SELECT DISTINCT map_id, one.code, other.code AS neighbour
    FROM own one JOIN own other USING (map_id, a, b)
),
reach(map_id, code, origin) AS (
    SELECT map_id, code, code FROM selected
    UNION
    SELECT map_id, neighbour, origin FROM reach JOIN links USING (map_id, code)
    WHERE origin < neighbour
)
SELECT *, count(*) OVER (PARTITION BY map_id, area_code) AS n_zones
FROM (SELECT map_id, code, min(origin) AS area_code FROM reach GROUP BY ALL)
