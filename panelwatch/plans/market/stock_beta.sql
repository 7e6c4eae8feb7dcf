SELECT code, count(*) AS n_returns,
       if(count(DISTINCT market) > 1, regr_slope(own, market), NULL) AS beta,
       avg(own) - beta * avg(market) AS alpha,
       if(count(DISTINCT market) > 1 AND count(DISTINCT own) > 1, corr(own, market) ** 2, NULL) AS r_squared
FROM (SELECT code, price_return AS own, avg(price_return) OVER (PARTITION BY target_date) AS market FROM plausible_returns)
GROUP BY code
HAVING count(*) >= 12
