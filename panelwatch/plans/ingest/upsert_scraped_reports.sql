SELECT * RENAME (roe_s AS roe)
FROM (
    SELECT * EXCLUDE (row_id), NULL::BIGINT AS page_id, 'kept' AS action
    FROM ratios ANTI JOIN scraped_ratios USING (target_date, code)
    UNION ALL BY NAME
    SELECT scraped_ratios.*, if(row_id IS NULL, 'inserted', 'updated') AS action
    FROM scraped_ratios LEFT JOIN ratios USING (target_date, code)
) SEMI JOIN real_dates USING (target_date)
