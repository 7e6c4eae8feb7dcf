WITH known AS (FROM cells WHERE value IS NOT NULL)
SELECT new.code, new.metric, new.target_date, old.target_date AS prev_date, new.value, old.value AS prev_value,
       if(new.value > old.value, 'up', 'down') AS direction,
       CASE WHEN old.target_date <> new.prev_date THEN 'gap'
            WHEN old.name IS DISTINCT FROM new.name OR old.sector IS DISTINCT FROM new.sector THEN 'identity' END AS reason
FROM known new ASOF JOIN known old ON old.code = new.code AND old.metric = new.metric AND new.ordinal > old.ordinal
WHERE new.value <> old.value AND reason IS NOT NULL
