WITH sets AS (
    SELECT map_id, account_id, m.layer_id, m.map_mode, requested_at,
           list_distinct(list(code)) AS codes
    FROM maps_with_rows m LEFT JOIN selected USING (map_id) GROUP BY ALL
),
pairs AS (
    SELECT map_id, lag(map_id) OVER w AS previous_map_id, len(codes) AS n_now,
           len(lag(codes) OVER w) AS n_before,
           len(list_intersect(codes, lag(codes) OVER w)) AS n_kept
    FROM sets
    WINDOW w AS (PARTITION BY account_id, layer_id, map_mode ORDER BY requested_at, map_id)
)
SELECT map_id, previous_map_id, n_now - n_kept AS n_added, n_before - n_kept AS n_removed, n_kept,
       n_kept / nullif(n_now + n_before - n_kept, 0) AS overlap
FROM pairs WHERE previous_map_id IS NOT NULL
