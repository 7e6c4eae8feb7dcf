WITH numbered AS (
    SELECT *, ordinal - row_number() OVER (PARTITION BY code, metric, direction ORDER BY ordinal) AS streak
    FROM steps WHERE direction IS NOT NULL
),
streaks AS (
    SELECT code, metric, direction, count(*) AS n, min(target_date) AS first_date, max(target_date) AS last_date,
           max(ordinal) = (FROM newest) AS is_running
    FROM numbered GROUP BY code, metric, direction, streak
)
SELECT code, metric, direction, n AS longest, first_date, last_date, max(if(is_running, n, 0)) OVER own AS running
FROM streaks
WINDOW own AS (PARTITION BY code, metric, direction)
QUALIFY row_number() OVER (own ORDER BY n DESC, last_date DESC) = 1
