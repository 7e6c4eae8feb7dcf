WITH lives AS (SELECT code, unnest(generate_series(min(ordinal), max(ordinal))) AS ordinal FROM panel GROUP BY code)
SELECT code, snapshots.target_date, numbers.target_date IS NOT NULL AS listed,
       last_value(price IGNORE NULLS) OVER w AS price,
       max(numbers.target_date) FILTER (numbers.price IS NOT NULL) OVER w AS price_date,
       last_value(roe_s IGNORE NULLS) OVER w AS roe_s,
       max(numbers.target_date) FILTER (numbers.roe_s IS NOT NULL) OVER w AS roe_s_date,
       last_value(rating IGNORE NULLS) OVER w AS rating,
       max(numbers.target_date) FILTER (numbers.rating IS NOT NULL) OVER w AS rating_date
FROM lives JOIN snapshots USING (ordinal) LEFT JOIN numbers USING (code, ordinal)
WINDOW w AS (PARTITION BY code ORDER BY ordinal)
