WITH unknown AS (
    SELECT map_id, layer_id, map_mode, cp, count(*) AS n_rows
    FROM asked ANTI JOIN zones USING (layer_id, map_mode, code) GROUP BY ALL
),
tries AS (
    SELECT map_id, layer_id, cp, rank, cause, t.mode AS map_mode,
           CASE WHEN t.mode = 'dept' OR length(text) >= 5 THEN text
                WHEN text[1] IN ('+', '-') THEN text[1] || lpad(text[2:], 4, '0')
                ELSE lpad(text, 5, '0') END AS code
    FROM unknown u, LATERAL (VALUES
        (1, 'white_space', u.map_mode, regexp_replace(cp, '[ \t\x{A0}]', '', 'g')),
        (2, 'decimal', u.map_mode, if(ends_with(cp, '.0'), cp[:-3], NULL)),
        (3, 'case', u.map_mode,
            translate(cp, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')),
        (4, 'lost_zero', u.map_mode, if(u.map_mode = 'dept', '0' || cp, NULL)),
        (5, 'wrong_mode', if(u.map_mode = 'dept', 'postal', 'dept'), cp)
    ) t(rank, cause, mode, text)
),
repairs AS (
    SELECT map_id, cp, arg_min(cause, rank) AS first_cause, arg_min(code, rank) AS zone
    FROM tries JOIN zones USING (layer_id, map_mode, code) GROUP BY ALL
)
SELECT map_id, cp, n_rows, coalesce(first_cause, 'unknown') AS cause,
       if(first_cause = 'wrong_mode', NULL, zone) AS repaired_code
FROM unknown LEFT JOIN repairs USING (map_id, cp)
