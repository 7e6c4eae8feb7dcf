WITH spaced AS (
    SELECT *, epoch(fetched_at) - epoch(lag(fetched_at) OVER (PARTITION BY target_date, code ORDER BY fetched_at)) AS pause
    FROM fetches
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY target_date, code ORDER BY fetched_at) AS burst FROM spaced
)
SELECT target_date, code, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS n_fetches,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_failed, n_failed < n_fetches AS succeeded
FROM numbered
GROUP BY target_date, code, burst
