SELECT target_date, if(price_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY target_date, side ORDER BY abs(price_return) DESC, code))::INT AS place,
       code, name, sector, price, prev_price, price_return
FROM price_returns
WHERE price_return <> 0
QUALIFY place <= 10
