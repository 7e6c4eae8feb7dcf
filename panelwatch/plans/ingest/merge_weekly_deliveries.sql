SELECT * EXCLUDE (nikkeiurl, quickurl, sbiurl), nikkeiurl, quickurl, sbiurl
FROM delivered_listings
LEFT JOIN delivered_quotes USING (target_date, code)
LEFT JOIN delivered_forecasts USING (target_date, code)
