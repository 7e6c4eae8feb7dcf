SELECT * EXCLUDE (fetched_at, http_status) RENAME (roe_s AS roe) FROM page_figures
