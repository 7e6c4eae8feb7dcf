WITH passed AS (FROM numbers WHERE per > 0 AND per <= 15 AND yield_rate >= 0.02 AND roe_s >= 0.08 AND rating >= 3)
SELECT target_date, code, name, sector, per, yield_rate, roe_s, rating,
       NOT EXISTS (FROM passed old WHERE old.code = new.code AND old.ordinal = new.ordinal - 1) AS is_new
FROM passed new
