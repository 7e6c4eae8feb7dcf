SELECT ['sector', 'date', NULL, 'all'][grouping(target_date, sector) + 1] AS level, metric, target_date, sector,
       count(*) FILTER (direction = 'up') AS n_up,
       count(*) FILTER (direction = 'down') AS n_down,
       count(*) FILTER (direction IS NULL) AS n_flat,
       (n_up - n_down) / count(*) AS net_share
FROM steps
WHERE same_identity
GROUP BY metric, ROLLUP (target_date, sector)
