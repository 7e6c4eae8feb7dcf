WITH wanted AS (
    SELECT page_id, target_date, unnest((SELECT list(metric) FROM catalog WHERE slot BETWEEN 7 AND 13)) AS metric
    FROM fetches SEMI JOIN real_dates USING (target_date) WHERE http_status = 200
),
shares AS (
    SELECT target_date, metric, count(*) AS n_pages, count(raw) AS n_found, count(coalesce(fraction, plain)) AS n_readable,
           n_found / n_pages AS found_share
    FROM wanted LEFT JOIN page_texts USING (page_id, metric) LEFT JOIN readings USING (raw)
    GROUP BY target_date, metric
)
SELECT *, lag(found_share) OVER (PARTITION BY metric ORDER BY target_date) AS prev_share,
       coalesce(prev_share - found_share > 0.05, false) AS drifted
FROM shares
