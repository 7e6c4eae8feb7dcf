SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_fetches,
       count(*) FILTER (http_status = 200 AND n_found > 0) AS n_usable,
       count(*) FILTER (http_status = 200 AND n_found = 0) AS n_no_figures,
       count(*) FILTER (http_status = 429) AS n_throttled,
       count(*) FILTER (http_status IS NULL) AS n_timeouts,
       count(*) FILTER (http_status NOT IN (200, 429)) AS n_other_errors,
       count(DISTINCT code) AS n_codes
FROM page_figures
GROUP BY hour_start
