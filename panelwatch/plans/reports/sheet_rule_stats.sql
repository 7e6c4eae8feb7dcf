WITH sheets AS (
    SELECT sheet_id, bool_or(row_no = 1) AS has_header, count(*) FILTER (row_no > 1) AS n_rows,
           coalesce(max(len(cells)) FILTER (row_no = 1), 0) AS width
    FROM sheet_rows GROUP BY sheet_id
)
SELECT sheet_id, has_header, n_rows,
       count(metric) AS n_metric_columns,
       count(metric) FILTER (is_percent) AS n_percent_columns,
       width - count(metric) AS n_other_columns,
       count(DISTINCT target_date) AS n_dates,
       2 * (count(metric) - count(DISTINCT metric)) AS n_rules
FROM sheets LEFT JOIN sheet_columns USING (sheet_id)
GROUP BY sheet_id, has_header, n_rows, width
