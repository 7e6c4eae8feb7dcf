SELECT code, name, sector, metric, target_date, prev_date, value, prev_value, direction, color
FROM steps JOIN colors USING (direction)
WHERE same_identity
