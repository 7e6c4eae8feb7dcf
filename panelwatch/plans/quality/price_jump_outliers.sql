WITH centred AS (SELECT *, median(price_return) OVER (PARTITION BY target_date) AS median_return FROM price_returns),
scaled AS (SELECT *, median(abs(price_return - median_return)) OVER (PARTITION BY target_date) AS mad FROM centred)
SELECT target_date, code, price, prev_price, price_return, median_return, mad, (price_return - median_return) / mad AS score
FROM scaled
WHERE mad > 0 AND abs(price_return - median_return) > 10 * mad
