SELECT sheet_id, row_no, col_no, metric, fraction, if(fraction IS NULL, raw, NULL) AS kept_text
FROM sheet_texts LEFT JOIN readings USING (raw)
WHERE is_percent
