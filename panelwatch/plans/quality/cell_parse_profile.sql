WITH classed AS (
    SELECT metric, target_date, if(is_percent, coalesce(fraction, plain), plain) AS value,
           CASE WHEN raw IS NULL THEN 'null'
                WHEN regexp_full_match(raw, '[\t-\r\pZ\x{FEFF}]*') THEN 'blank'
                WHEN is_percent AND fraction IS NOT NULL THEN 'percent'
                WHEN plain IS NOT NULL THEN 'plain'
                ELSE 'unreadable' END AS kind
    FROM provider_texts JOIN real_dates USING (target_date) JOIN catalog USING (metric) LEFT JOIN readings USING (raw)
)
SELECT metric, target_date, count(*) AS n_cells,
       count(*) FILTER (kind = 'null') AS n_null,
       count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'percent') AS n_percent,
       count(*) FILTER (kind = 'plain') AS n_plain,
       count(*) FILTER (kind = 'unreadable') AS n_unreadable,
       min(value) AS min_value, max(value) AS max_value
FROM classed
GROUP BY metric, target_date
