WITH holdings AS (
    SELECT numbers.target_date, price_return, count(*) OVER week AS n,
           row_number() OVER (week ORDER BY earning_yield, numbers.code) - 1 AS i
    FROM numbers JOIN plausible_returns ON plausible_returns.code = numbers.code AND prev_date = numbers.target_date
    WHERE earning_yield IS NOT NULL
    WINDOW week AS (PARTITION BY numbers.target_date)
),
portfolios AS (
    SELECT target_date, (5 * i // n + 1)::INT AS quintile, count(*) AS n_stocks, avg(price_return) AS mean_return
    FROM holdings WHERE n >= 5 GROUP BY ALL
)
SELECT *, product(1 + mean_return) OVER (PARTITION BY quintile ORDER BY target_date) AS wealth FROM portfolios
