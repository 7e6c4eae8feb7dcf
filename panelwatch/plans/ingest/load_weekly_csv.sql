SELECT * EXCLUDE (in_use) RENAME (roe_n AS roe)
FROM (FROM listing_lines UNION ALL BY NAME FROM quote_lines UNION ALL BY NAME FROM forecast_lines)
