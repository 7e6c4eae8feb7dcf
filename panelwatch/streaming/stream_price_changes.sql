WITH quoted AS (
    SELECT code, target_date, prev_date, plain FROM quotes JOIN snapshots USING (target_date) JOIN readings ON raw = price
)
SELECT new.code, new.target_date, new.prev_date, new.plain AS price, old.plain AS prev_price, direction, color
FROM quoted new
JOIN quoted old ON old.code = new.code AND old.target_date = new.prev_date
JOIN colors ON sign = sign(new.plain - old.plain)
