WITH filled AS (
    SELECT code, target_date, last_value(name IGNORE NULLS) OVER w AS name, last_value(sector IGNORE NULLS) OVER w AS sector,
           row_number() OVER w AS row_no, count(*) OVER (PARTITION BY code) AS n_rows
    FROM panel WINDOW w AS (PARTITION BY code ORDER BY target_date)
),
starts AS (
    FROM filled WINDOW w AS (PARTITION BY code ORDER BY target_date)
    QUALIFY row_no = 1 OR name IS DISTINCT FROM lag(name) OVER w OR sector IS DISTINCT FROM lag(sector) OVER w
)
SELECT code, (row_number() OVER w)::INT AS version, name, sector, target_date AS valid_from,
       lead(target_date) OVER w AS valid_to, coalesce(lead(row_no) OVER w, n_rows + 1) - row_no AS n_snapshots
FROM starts
WINDOW w AS (PARTITION BY code ORDER BY target_date)
