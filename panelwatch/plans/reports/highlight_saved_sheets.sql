WITH paired AS (
    SELECT *, lead(value) OVER (PARTITION BY sheet_id, row_no, metric ORDER BY target_date DESC, col_no) AS prev_value
    FROM sheet_texts LEFT JOIN text_values USING (raw, is_percent)
)
SELECT sheet_id, row_no, col_no, code, metric, target_date, nullif(raw, '') AS raw, value, prev_value,
       direction, color, display
FROM paired LEFT JOIN colors ON sign = sign(value - prev_value)
