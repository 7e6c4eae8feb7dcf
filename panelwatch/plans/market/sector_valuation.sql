SELECT target_date, sector, metric, count(*) AS n_values, avg(value) AS mean_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3
FROM cells
WHERE metric IN ('per', 'pbr', 'yield_rate') AND value IS NOT NULL AND sector IS NOT NULL
GROUP BY ALL
