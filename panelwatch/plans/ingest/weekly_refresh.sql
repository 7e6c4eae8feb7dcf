WITH new_listings AS (
    SELECT target_date, code, name FROM listings ANTI JOIN delivered_listings USING (target_date)
    UNION ALL SELECT target_date, code, name FROM delivered_listings
),
new_ratios AS (
    SELECT * EXCLUDE (row_id) FROM ratios ANTI JOIN scraped_ratios USING (target_date, code)
    UNION ALL BY NAME SELECT * EXCLUDE (page_id) FROM scraped_ratios
),
new_forecasts AS (
    SELECT * EXCLUDE (row_id) FROM forecasts ANTI JOIN delivered_forecasts USING (target_date)
    UNION ALL BY NAME FROM delivered_forecasts
),
weeks AS (
    SELECT target_date, lag(target_date) OVER (ORDER BY target_date) AS prev_date
    FROM (FROM real_dates SEMI JOIN new_listings USING (target_date) ORDER BY target_date DESC LIMIT 4)
),
new_panel AS (
    SELECT * EXCLUDE (origin)
    FROM new_listings
    JOIN weeks USING (target_date)
    LEFT JOIN reloaded_quotes USING (target_date, code)
    LEFT JOIN new_ratios USING (target_date, code)
    LEFT JOIN new_forecasts USING (target_date, code)
),
new_cells AS (
    FROM (FROM new_panel UNPIVOT (raw FOR metric IN (COLUMNS(* EXCLUDE (target_date, prev_date, code, name, sector)))))
    JOIN catalog USING (metric) JOIN text_values USING (raw, is_percent)
)
SELECT nullif(new.code, '') AS code, nullif(new.name, '') AS name, nullif(new.sector, '') AS sector,
       new.metric, new.target_date, new.prev_date, new.value, old.value AS prev_value, direction, color
FROM new_cells new
JOIN new_cells old
  ON old.code = new.code AND old.metric = new.metric AND old.target_date = new.prev_date
 AND old.name IS NOT DISTINCT FROM new.name AND old.sector IS NOT DISTINCT FROM new.sector
JOIN colors ON sign = sign(new.value - old.value)
