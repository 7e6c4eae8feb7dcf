SELECT *, abs(stated - expected) AS gap
FROM (
    SELECT target_date, code, 'earning_yield_vs_per' AS check_name, earning_yield AS stated, 1 / per AS expected
    FROM numbers WHERE per > 0
    UNION ALL SELECT target_date, code, 'roe_vs_pbr_per', roe_n, pbr / per FROM numbers WHERE per > 0
    UNION ALL SELECT target_date, code, 'roe_between_providers', roe_n, roe_s FROM numbers
)
WHERE gap > 0.05
