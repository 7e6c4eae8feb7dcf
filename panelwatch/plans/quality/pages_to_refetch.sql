WITH listed AS (
    SELECT target_date, code, name, sbiurl FROM listings ANTI JOIN delivered_listings USING (target_date)
    UNION ALL SELECT target_date, code, name, sbiurl FROM delivered_listings
)
SELECT target_date, code, name, sbiurl, count(page_id) OVER own AS n_fetches, fetched_at AS last_fetched_at,
       CASE WHEN page_id IS NULL THEN 'never_fetched'
            WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status = 200 THEN 'no_figures'
            WHEN http_status = 429 THEN 'throttled'
            ELSE 'other_error' END AS last_outcome
FROM listed
SEMI JOIN real_dates USING (target_date)
SEMI JOIN fetches USING (target_date)
ANTI JOIN ratios USING (target_date, code)
ANTI JOIN scraped_ratios USING (target_date, code)
LEFT JOIN page_figures USING (target_date, code)
WINDOW own AS (PARTITION BY target_date, code)
QUALIFY row_number() OVER (own ORDER BY fetched_at DESC, page_id DESC) = 1
