WITH own AS (
    SELECT DISTINCT layer_id, code, a, b, length
    FROM keyed JOIN edges USING (feature_id) WHERE map_mode = 'postal'
)
SELECT layer_id, one.code AS code_a, other.code AS code_b, count(*) AS n_edges,
       sum(one.length) AS border_length
FROM own one JOIN own other USING (layer_id, a, b) WHERE one.code < other.code GROUP BY ALL
