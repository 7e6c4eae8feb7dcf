WITH bars AS (
    SELECT code, date_trunc('month', snapshot_day) AS first_day,
           arg_min(plain, target_date) AS open_price, max(plain) AS high_price, min(plain) AS low_price,
           arg_max(plain, target_date) AS close_price, avg(plain) AS mean_price, count(*) AS n_prices
    FROM quotes JOIN real_dates USING (target_date) JOIN readings ON raw = price
    WHERE plain > 0
    GROUP BY ALL
)
SELECT bar.code, strftime(bar.first_day, '%Y%m') AS year_month, bar.* EXCLUDE (code, first_day),
       bar.close_price / previous.close_price - 1 AS month_return
FROM bars bar LEFT JOIN bars previous ON previous.code = bar.code AND previous.first_day = bar.first_day - INTERVAL 1 MONTH
