WITH pairs AS (
    SELECT cells.target_date, metric, value, price_return
    FROM cells JOIN price_returns ON price_returns.code = cells.code AND price_returns.prev_date = cells.target_date
    WHERE value IS NOT NULL
),
ranked AS (
    SELECT target_date, metric,
           (rank() OVER by_value + count(*) OVER by_value) / 2 AS x,
           (rank() OVER by_return + count(*) OVER by_return) / 2 AS y
    FROM pairs
    WINDOW by_value AS (PARTITION BY target_date, metric ORDER BY value),
           by_return AS (PARTITION BY target_date, metric ORDER BY price_return)
)
SELECT target_date, metric, count(*) AS n_pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS rank_correlation
FROM ranked
GROUP BY target_date, metric
HAVING count(*) >= 3
