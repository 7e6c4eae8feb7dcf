SELECT target_date, code, metric, sector, value,
       percent_rank() OVER (PARTITION BY target_date, metric ORDER BY value) AS market_percentile,
       CASE WHEN sector IS NOT NULL
            THEN percent_rank() OVER (PARTITION BY target_date, metric, sector ORDER BY value) END AS sector_percentile
FROM cells
WHERE metric IN ('per', 'pbr', 'yield_rate', 'roe_n') AND value IS NOT NULL
