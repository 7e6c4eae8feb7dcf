WITH covered AS (
    SELECT 'nikkei_reports' AS provider, target_date, code, true AS is_covered FROM quotes
    UNION ALL SELECT 'sbi_reports', target_date, code, true FROM ratios
    UNION ALL SELECT 'moneyworld_reports', target_date, code, true FROM forecasts
),
all_keys AS (
    SELECT unnest(['nikkei_reports', 'sbi_reports', 'moneyworld_reports']) AS provider, target_date, code
    FROM (SELECT target_date, code FROM listings UNION SELECT target_date, code FROM covered)
    SEMI JOIN real_dates USING (target_date)
)
SELECT provider, target_date,
       count(row_id) AS n_listed,
       count(row_id) FILTER (is_covered) AS n_matched,
       n_listed - n_matched AS n_missing,
       count(is_covered) - n_matched AS n_unlisted,
       n_matched / nullif(n_listed, 0) AS coverage
FROM all_keys LEFT JOIN listings USING (target_date, code) LEFT JOIN covered USING (provider, target_date, code)
GROUP BY provider, target_date
