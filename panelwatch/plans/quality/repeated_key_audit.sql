WITH contents AS (
    SELECT 1 AS side, * EXCLUDE (row_id), count(*) AS n FROM consensus_url GROUP BY ALL
    UNION ALL BY NAME SELECT 2 AS side, * EXCLUDE (row_id), count(*) AS n FROM nikkei_reports GROUP BY ALL
    UNION ALL BY NAME SELECT 3 AS side, * EXCLUDE (row_id), count(*) AS n FROM sbi_reports GROUP BY ALL
    UNION ALL BY NAME SELECT 4 AS side, * EXCLUDE (row_id), count(*) AS n FROM moneyworld_reports GROUP BY ALL
)
SELECT target_date, code,
       sum(if(side = 1, n, 0))::BIGINT AS n_spine,
       sum(if(side = 2, n, 0))::BIGINT AS n_nikkei,
       sum(if(side = 3, n, 0))::BIGINT AS n_sbi,
       sum(if(side = 4, n, 0))::BIGINT AS n_moneyworld,
       count(*) > count(DISTINCT side) AS conflicting,
       n_spine * greatest(n_nikkei, 1) * greatest(n_sbi, 1) * greatest(n_moneyworld, 1) AS merged_rows
FROM contents
WHERE target_date IS NOT NULL AND code IS NOT NULL
GROUP BY target_date, code
HAVING greatest(n_spine, n_nikkei, n_sbi, n_moneyworld) > 1
