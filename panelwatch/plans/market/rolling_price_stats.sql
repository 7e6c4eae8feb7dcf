SELECT own.code, own.target_date, own.price,
       avg(past.price) FILTER (own.ordinal - past.ordinal < 4) AS mean_4,
       avg(past.price) AS mean_13, max(past.price) AS high_13, min(past.price) AS low_13, count(*) AS n_prices_13,
       stddev_samp(price_return) AS volatility_13
FROM prices own
JOIN prices past ON past.code = own.code AND own.ordinal - past.ordinal BETWEEN 0 AND 12
LEFT JOIN price_returns ON price_returns.code = past.code AND price_returns.ordinal = past.ordinal
GROUP BY ALL
