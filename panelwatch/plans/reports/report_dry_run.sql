WITH requests (spec, start_date, end_date) AS (VALUES
    ('20250728', '20250728', '20250728'),
    ('20250721', '20250721', '20250721'),
    ('20250701-0731', '20250701', '20250731'),
    ('20241220-20250110', '20241220', '20250110'),
    ('20251220-0110', '20251220', '20250110'),
    ('20240101-20251231', '20240101', '20251231'),
    ('2025-07-28', NULL, NULL),
    ('20250230', NULL, NULL),
    ('20250701-', NULL, NULL)
),
sizes AS (
    SELECT spec, count(DISTINCT target_date) AS n_snapshots,
           count(DISTINCT (code, name, sector)) FILTER (code IS NOT NULL) AS n_rows
    FROM requests LEFT JOIN snapshots ON target_date BETWEEN start_date AND end_date LEFT JOIN panel USING (target_date)
    WHERE start_date IS NOT NULL
    GROUP BY spec
)
SELECT spec, CASE WHEN n_snapshots > 0 THEN 'ready' WHEN n_snapshots = 0 THEN 'empty' ELSE 'rejected' END AS status,
       start_date, end_date, n_snapshots, n_rows,
       if(n_snapshots = 0, 0, 7 + 27 * n_snapshots) AS n_columns,
       if(n_snapshots = 0, 0, 54 * (n_snapshots - 1)) AS n_rules
FROM requests LEFT JOIN sizes USING (spec)
