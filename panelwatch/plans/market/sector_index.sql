WITH grid AS (
    SELECT sector, unnest((SELECT list(target_date) FROM snapshots)) AS target_date
    FROM (SELECT DISTINCT sector FROM panel WHERE sector IS NOT NULL)
),
weeks AS (
    SELECT sector, target_date, count(price_return) AS n_stocks, avg(price_return) AS mean_return
    FROM grid LEFT JOIN plausible_returns USING (sector, target_date) GROUP BY ALL
)
SELECT *, 100 * product(1 + coalesce(mean_return, 0)) OVER (PARTITION BY sector ORDER BY target_date) AS index_level
FROM weeks
