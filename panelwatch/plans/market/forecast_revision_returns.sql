WITH forward AS (
    SELECT old.code, old.target_date, new.price / old.price - 1 AS forward_return
    FROM prices old JOIN prices new ON new.code = old.code AND new.ordinal = old.ordinal + 4
)
SELECT code, target_date, prev_value AS old_profit, value AS new_profit, direction, forward_return, market_return
FROM steps
LEFT JOIN forward USING (code, target_date)
LEFT JOIN (SELECT target_date, avg(forward_return) AS market_return FROM forward GROUP BY target_date) USING (target_date)
WHERE metric = 'profit' AND direction IS NOT NULL
