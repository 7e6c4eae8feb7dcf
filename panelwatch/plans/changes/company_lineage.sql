WITH RECURSIVE named AS (
    SELECT DISTINCT code, nullif(regexp_replace(name, '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g'), '') AS name
    FROM panel
),
reached (code, other) AS (
    SELECT DISTINCT code, code FROM named
    UNION
    SELECT reached.code, b.code FROM reached JOIN named a ON a.code = reached.other JOIN named b ON b.name = a.name
),
members AS (
    FROM (SELECT code, min(other) AS company_code FROM reached GROUP BY code)
    JOIN (SELECT code, max(target_date) AS last_listed FROM panel GROUP BY code) USING (code)
)
SELECT code, company_code, count(*) OVER company AS n_codes,
       first_value(code) OVER (company ORDER BY last_listed DESC, code) AS latest_code
FROM members
WINDOW company AS (PARTITION BY company_code)
