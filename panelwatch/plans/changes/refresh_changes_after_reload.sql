WITH new_cells AS (
    FROM (
        FROM (FROM listings JOIN snapshots USING (target_date) JOIN reloaded_quotes USING (target_date, code))
        UNPIVOT (raw FOR metric IN (price, per, yield_rate, pbr, roe_n, earning_yield))
    ) JOIN catalog USING (metric) JOIN text_values USING (raw, is_percent)
),
rebuilt AS (
    SELECT new.code, new.metric, new.target_date, direction
    FROM new_cells new
    JOIN new_cells old
      ON old.code = new.code AND old.metric = new.metric AND old.target_date = new.prev_date
     AND old.name IS NOT DISTINCT FROM new.name AND old.sector IS NOT DISTINCT FROM new.sector
    JOIN colors ON sign = sign(new.value - old.value)
),
previous AS (FROM steps JOIN catalog USING (metric) WHERE same_identity AND slot <= 6)
SELECT code, metric, target_date, previous.direction AS old_direction, rebuilt.direction AS new_direction
FROM previous FULL JOIN rebuilt USING (code, metric, target_date)
WHERE previous.direction IS DISTINCT FROM rebuilt.direction
