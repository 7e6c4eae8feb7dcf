WITH tallies AS (
    SELECT code, count(metric) AS n_compared,
           count(*) FILTER (direction = 'up') AS n_up, count(*) FILTER (direction = 'down') AS n_down, n_up - n_down AS net
    FROM (SELECT DISTINCT code FROM panel WHERE ordinal > (FROM newest) - 4)
    LEFT JOIN (FROM steps WHERE ordinal > (FROM newest) - 3) USING (code)
    GROUP BY code
)
SELECT *, rank() OVER (ORDER BY net DESC) AS place FROM tallies
