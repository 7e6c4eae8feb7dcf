WITH stored AS (
    SELECT 'consensus_url' AS table_name, row_id, target_date, code FROM consensus_url
    UNION ALL SELECT 'nikkei_reports', row_id, target_date, code FROM nikkei_reports
    UNION ALL SELECT 'sbi_reports', row_id, target_date, code FROM sbi_reports
    UNION ALL SELECT 'moneyworld_reports', row_id, target_date, code FROM moneyworld_reports
), respelled AS (
    SELECT *, replace(target_date, '-', '') AS digits,
           [if(unicode(c) BETWEEN 65281 AND 65374, chr(unicode(c) - 65248), c) FOR c IN string_split(code, '')] AS narrow,
           array_to_string([if(c BETWEEN 'a' AND 'z', upper(c), c) FOR c IN narrow], '') AS upper_case
    FROM stored
), fixed AS (
    SELECT table_name, row_id, respelled.target_date, code, real_dates.target_date AS fixed_date,
           nullif(regexp_replace(regexp_replace(upper_case, '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g'),
                                 '\.0$', ''), '') AS fixed_code
    FROM respelled LEFT JOIN real_dates ON real_dates.target_date = if(length(digits) = 6, '20' || digits, digits)
)
SELECT *, CASE WHEN fixed_date IS NULL OR fixed_code IS NULL THEN 'unusable'
               WHEN row_id < max(row_id) OVER same_key THEN 'superseded'
               WHEN row_id > min(row_id) OVER same_key THEN 'replaces'
               ELSE 'restored' END AS outcome
FROM fixed WINDOW same_key AS (PARTITION BY table_name, fixed_date, fixed_code)
QUALIFY outcome = 'unusable' OR fixed_date <> target_date OR fixed_code <> code
