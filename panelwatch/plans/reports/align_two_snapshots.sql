WITH ends AS (
    SELECT * EXCLUDE (target_date, snapshot_day, ordinal, prev_date, nikkeiurl, quickurl, sbiurl),
           ordinal = 1 AS is_old, ordinal = (FROM newest) AS is_new
    FROM panel
)
SELECT code, name, sector,
       CASE WHEN NOT bool_or(is_old) THEN 'new_only' WHEN NOT bool_or(is_new) THEN 'old_only' ELSE 'both' END AS presence,
       max(COLUMNS(* EXCLUDE (code, name, sector, is_old, is_new))) FILTER (is_new) AS "\0_new",
       max(COLUMNS(* EXCLUDE (code, name, sector, is_old, is_new))) FILTER (is_old) AS "\0_old"
FROM ends
WHERE is_old OR is_new
GROUP BY code, name, sector
