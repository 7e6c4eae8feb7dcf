SELECT code, target_date, metric, raw, value, sheet_id,
       count(*) OVER candidates AS n_cells,
       count(DISTINCT round(value, 8)) OVER candidates AS n_values
FROM sheet_texts LEFT JOIN text_values USING (raw, is_percent)
WHERE code IS NOT NULL AND raw <> ''
WINDOW candidates AS (PARTITION BY code, target_date, metric)
QUALIFY row_number() OVER (candidates ORDER BY saved_at DESC, sheet_id DESC, row_no DESC, col_no DESC) = 1
