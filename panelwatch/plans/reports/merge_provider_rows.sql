SELECT l.target_date, l.code, l.name,
       q.* EXCLUDE (row_id, target_date, code) RENAME (roe AS roe_n),
       r.* EXCLUDE (row_id, target_date, code) RENAME (roe AS roe_s),
       f.* EXCLUDE (row_id, target_date, code),
       l.nikkeiurl, l.quickurl, l.sbiurl
FROM consensus_url l
LEFT JOIN nikkei_reports q USING (target_date, code)
LEFT JOIN sbi_reports r USING (target_date, code)
LEFT JOIN moneyworld_reports f USING (target_date, code)
