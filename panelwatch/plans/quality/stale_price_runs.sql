WITH numbered AS (
    SELECT cells.*, count(*) FILTER (steps.value IS NULL OR direction IS NOT NULL)
                    OVER (PARTITION BY code ORDER BY target_date) AS run
    FROM cells LEFT JOIN steps USING (code, metric, target_date)
    WHERE metric = 'price' AND cells.value IS NOT NULL
)
SELECT code, min(target_date) AS first_date, max(target_date) AS last_date, count(*) AS n_snapshots,
       min(value) AS price, max(ordinal) = (FROM newest) AS ongoing
FROM numbered
GROUP BY code, run
HAVING count(*) >= 4
