WITH RECURSIVE numbered AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY ordinal) AS step FROM prices),
smoothed (code, target_date, price, step, level, slope) AS (
    SELECT code, target_date, price, step, price, 0::DOUBLE FROM numbered WHERE step = 1
    UNION ALL
    SELECT new.code, new.target_date, new.price, new.step,
           0.4 * new.price + 0.6 * (old.level + old.slope) AS new_level,
           0.1 * (new_level - old.level) + 0.9 * old.slope
    FROM smoothed old JOIN numbered new ON new.code = old.code AND new.step = old.step + 1
)
SELECT code, target_date, price, level, level + slope AS forecast FROM smoothed
