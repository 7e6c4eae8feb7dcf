WITH falls AS (
    SELECT *, max(price) OVER (PARTITION BY code ORDER BY ordinal) AS peak, 1 - price / peak AS drawdown FROM prices
),
worst AS (FROM falls QUALIFY row_number() OVER (PARTITION BY code ORDER BY drawdown DESC, ordinal) = 1)
SELECT worst.code, drawdown,
       max(other.target_date) FILTER (other.ordinal < worst.ordinal AND other.price = peak) AS peak_date,
       if(drawdown > 0, worst.target_date, NULL) AS trough_date,
       min(other.target_date) FILTER (other.ordinal > worst.ordinal AND other.price >= peak) AS recovery_date
FROM worst LEFT JOIN prices other ON other.code = worst.code AND drawdown > 0
GROUP BY worst.code, drawdown, worst.target_date
