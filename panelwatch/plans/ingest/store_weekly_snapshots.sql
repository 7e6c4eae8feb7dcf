SELECT * RENAME (roe_n AS roe) FROM reloaded_quotes SEMI JOIN real_dates USING (target_date)
