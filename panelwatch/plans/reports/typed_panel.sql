SELECT target_date, snapshot_day, numbers.* EXCLUDE (target_date, ordinal)
FROM numbers JOIN real_dates USING (target_date)
