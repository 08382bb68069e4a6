WITH demand AS (
    SELECT layer_id, map_mode, code, count(*) AS n_rows
    FROM asked WHERE map_mode = 'postal' GROUP BY ALL
),
candidates AS (
    SELECT u.layer_id, u.code, u.n_rows, z.code AS zone, coalesce(z.n_rows, 0) AS zone_rows
    FROM (FROM demand ANTI JOIN zones USING (layer_id, map_mode, code)) u
    JOIN (FROM zones LEFT JOIN demand USING (layer_id, map_mode, code)) z
        ON z.layer_id = u.layer_id AND z.map_mode = u.map_mode
    WHERE list_bool_or([
        u.code[:i] = z.code[:i]
        AND (u.code[i + 2:] IN (z.code[i + 1:], z.code[i + 2:]) OR u.code[i + 1:] = z.code[i + 2:])
        FOR i IN range(length(z.code) + 1)
    ])
)
SELECT layer_id, code, n_rows, count(*) AS n_candidates,
       first(zone ORDER BY zone_rows DESC, zone) AS suggestion
FROM candidates GROUP BY ALL
