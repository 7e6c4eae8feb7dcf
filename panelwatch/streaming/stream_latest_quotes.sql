WITH latest AS (
    SELECT * RENAME (roe AS roe_n), count(*) OVER (PARTITION BY code) AS n_rows
    FROM nikkei_reports SEMI JOIN real_dates USING (target_date)
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY target_date DESC, row_id DESC) = 1
),
valued AS (
    SELECT code, target_date, row_id, sector, n_rows, metric, value
    FROM (FROM latest UNPIVOT INCLUDE NULLS (raw FOR metric IN (price, per, yield_rate, pbr, roe_n, earning_yield)))
    JOIN catalog USING (metric) LEFT JOIN text_values USING (raw, is_percent)
)
SELECT * EXCLUDE (n_rows), n_rows
FROM valued PIVOT (max(value) FOR metric IN (price, per, yield_rate, pbr, roe_n, earning_yield))
