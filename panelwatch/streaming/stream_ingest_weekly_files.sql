SELECT line_id, delivered_at, * EXCLUDE (line_id, delivered_at, table_name, in_use) FROM forecast_lines
