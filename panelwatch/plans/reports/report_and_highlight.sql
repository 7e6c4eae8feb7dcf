WITH weeks AS (FROM snapshots WHERE target_date BETWEEN '20250701' AND '20250731'),
chosen AS (FROM cells SEMI JOIN weeks USING (target_date)),
grid AS (
    SELECT code, name, sector, metric, unnest((SELECT list(target_date) FROM weeks)) AS target_date
    FROM (SELECT DISTINCT code, name, sector, metric FROM chosen)
),
paired AS (
    SELECT grid.*, raw, value, display, lag(grid.target_date) OVER w AS prev_date, lag(value) OVER w AS prev_value
    FROM grid LEFT JOIN chosen
      ON chosen.code = grid.code AND chosen.metric = grid.metric AND chosen.target_date = grid.target_date
     AND chosen.name IS NOT DISTINCT FROM grid.name AND chosen.sector IS NOT DISTINCT FROM grid.sector
    WINDOW w AS (PARTITION BY grid.code, grid.name, grid.sector, grid.metric ORDER BY grid.target_date)
)
SELECT nullif(code, '') AS code, nullif(name, '') AS name, nullif(sector, '') AS sector, metric, target_date, prev_date,
       nullif(raw, '') AS raw, value, prev_value, direction, color, display
FROM paired LEFT JOIN colors ON sign = sign(value - prev_value)
