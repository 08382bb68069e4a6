WITH named AS (
    SELECT layer_id AS own_id, code, count(*) AS n, list_sort(list_distinct(list(nom))) AS names
    FROM keyed WHERE map_mode = 'postal' AND code IS NOT NULL GROUP BY ALL
),
pairs AS (SELECT layer_id, previous_layer_id FROM editions WHERE edition_no > 1)
SELECT layer_id, code, previous_layer_id,
       CASE WHEN b.n IS NULL THEN 'added' WHEN a.n IS NULL THEN 'removed' ELSE 'changed' END
           AS difference,
       coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after
FROM (FROM pairs JOIN named ON own_id = layer_id) a
FULL JOIN (FROM pairs JOIN named ON own_id = previous_layer_id) b
    USING (layer_id, previous_layer_id, code)
WHERE a.names IS DISTINCT FROM b.names
