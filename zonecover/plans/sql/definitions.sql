-- Terms that the other statements share.
WITH
modes(map_mode) AS (VALUES ('postal'), ('dept')),
missing_marks(mark) AS (
    SELECT unnest([
        '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ])
),
list_items AS (
    SELECT * FROM (
        SELECT map_id, layer_id, map_mode,
               generate_subscripts(string_split(zone_list, ','), 1) - 1 AS pos,
               unnest(string_split(zone_list, ',')) AS item
        FROM map_requests
    ) WHERE item <> ''
),
-- The code that each text in the tables stands for, in each mode.
spellings AS (
    SELECT text, map_mode,
           CASE WHEN map_mode = 'dept' OR length(text) >= 5 THEN text
                WHEN text[1] IN ('+', '-') THEN text[1] || lpad(text[2:], 4, '0')
                ELSE lpad(text, 5, '0') END AS code
    FROM modes, (
        SELECT code_post AS text FROM zone_features
        UNION SELECT cp FROM request_rows
        UNION SELECT item FROM list_items
        UNION SELECT home_cp FROM vehicles
    )
),
keyed AS (
    SELECT f.*, 'postal' AS map_mode, s.code
    FROM zone_features f LEFT JOIN spellings s ON s.text = f.code_post AND s.map_mode = 'postal'
    UNION ALL
    SELECT *, 'dept', dep FROM zone_features
),
zones AS (
    SELECT layer_id, map_mode, code, count(*) AS n_features
    FROM keyed WHERE code IS NOT NULL GROUP BY ALL
),
zone_totals AS (SELECT layer_id, map_mode, count(*) AS n_zones FROM zones GROUP BY ALL),
map_zones AS (SELECT * FROM map_requests JOIN zones USING (layer_id, map_mode)),
maps_with_rows AS (SELECT * FROM map_requests WHERE map_id IN (SELECT map_id FROM request_rows)),
asked AS (
    SELECT r.*, m.account_id, m.layer_id, m.map_mode, s.code
    FROM request_rows r JOIN map_requests m USING (map_id)
    JOIN spellings s ON s.text = r.cp AND s.map_mode = m.map_mode
    WHERE r.cp NOT IN (SELECT mark FROM missing_marks)
),
codes AS (
    SELECT map_id, layer_id, map_mode, code, min(row_id) AS first_row_id, count(*) AS n_rows
    FROM asked GROUP BY ALL
),
selected AS (SELECT * FROM codes JOIN zones USING (layer_id, map_mode, code)),
flagged AS (
    SELECT m.map_id, m.color_active, m.color_inactive, k.*,
           EXISTS (FROM selected s WHERE s.map_id = m.map_id AND s.code = k.code) AS present
    FROM maps_with_rows m JOIN keyed k USING (layer_id, map_mode)
),
searched AS (
    SELECT *, row_number() OVER (PARTITION BY map_id ORDER BY code) AS position
    FROM map_zones WHERE contains(lower(code), lower(coalesce(search_text, '')))
),
resolved AS (
    SELECT map_id, code, origin FROM (
        SELECT *, CASE WHEN manual_picks IS NOT NULL THEN 'manual'
                       WHEN map_id IN (SELECT map_id FROM selected) THEN 'imported'
                       ELSE 'default' END AS origin
        FROM searched
    ) z
    WHERE CASE origin
        WHEN 'manual' THEN list_contains(manual_picks, code)
        WHEN 'imported' THEN EXISTS (FROM selected s WHERE s.map_id = z.map_id AND s.code = z.code)
        ELSE position <= 5 END
),
editions AS (
    SELECT *, row_number() OVER w AS edition_no, lag(layer_id) OVER w AS previous_layer_id,
           lead(published_on) OVER w AS next_published_on
    FROM zone_layers WINDOW w AS (PARTITION BY territory_id ORDER BY published_on, layer_id)
),
-- Each step from one ring point p to the next point q, closing open rings.
steps AS (
    SELECT feature_id, ring[1] AS origin, unnest(ring) AS p, unnest(ring[2:] || ring[1:1]) AS q
    FROM (SELECT feature_id, unnest(geom.rings) AS ring FROM zone_features)
),
edges AS (
    SELECT feature_id, least(p, q) AS a, greatest(p, q) AS b,
           sqrt((p.x - q.x) ^ 2 + (p.y - q.y) ^ 2) AS length
    FROM steps WHERE p <> q
),
areas AS (
    SELECT feature_id,
           sum((p.x - origin.x) * (q.y - origin.y) - (q.x - origin.x) * (p.y - origin.y)) / 2
               AS signed_area
    FROM steps GROUP BY ALL
),
components AS (
    SELECT *, lower(file_path[-4:]) AS extension, file_path[:-5] AS stem
    FROM bundle_files WHERE lower(file_path[-4:]) IN ('.shp', '.shx', '.dbf', '.prj', '.cpg')
),
deliveries AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                   THEN payload END AS object
    FROM telemetry_messages
),
accepted AS (
    SELECT * FROM deliveries WHERE ts IS NOT NULL AND regexp_full_match(vin, '[A-Z0-9]{17}')
),
-- A member's JSON text casts to a number only if it is one, since a string keeps its quotes.
messages AS (
    SELECT DISTINCT *,
           try_cast((object -> '$.soc')::VARCHAR AS DOUBLE) AS soc,
           try_cast((object -> '$.odometer_km')::VARCHAR AS DOUBLE) AS odometer_km,
           try_cast((object -> '$.speed_kmh')::VARCHAR AS DOUBLE) AS speed_kmh,
           try_cast((object -> '$.power_kw')::VARCHAR AS DOUBLE) AS power_kw,
           CASE (object -> '$.charging')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
               AS charging,
           try_cast((object -> '$.temp_c')::VARCHAR AS DOUBLE) AS temp_c,
           try_cast((object -> '$.gps.lat')::VARCHAR AS DOUBLE) AS lat,
           try_cast((object -> '$.gps.lon')::VARCHAR AS DOUBLE) AS lon
    FROM accepted
),
merged AS (
    SELECT event_id, vin, ts, soc, odometer_km, false AS added FROM telemetry_history
    UNION ALL
    SELECT event_id, vin, ts, soc, odometer_km, true
    FROM messages ANTI JOIN telemetry_history USING (vin, event_id)
),
readings AS (
    SELECT *, CASE WHEN soc BETWEEN 0 AND 100 THEN soc END AS sound_soc,
           CASE WHEN odometer_km > 0
                 AND odometer_km >= max(odometer_km) OVER (PARTITION BY vin ORDER BY ts)
                THEN odometer_km END AS sound_odometer_km
    FROM (
        FROM telemetry_history
        QUALIFY event_id = max(event_id) OVER (PARTITION BY vin, ts)
    )
)
