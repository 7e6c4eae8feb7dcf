WITH old AS (
    SELECT target_date, code, metric, raw, value, true AS present
    FROM provider_texts SEMI JOIN delivered_texts USING (target_date, metric)
    JOIN catalog USING (metric) LEFT JOIN text_values USING (raw, is_percent)
),
new AS (
    SELECT target_date, code, metric, raw, value, true AS present
    FROM delivered_texts SEMI JOIN provider_texts USING (target_date, metric)
    JOIN catalog USING (metric) LEFT JOIN text_values USING (raw, is_percent)
)
SELECT target_date, code, metric,
       CASE WHEN old.present IS NULL THEN 'added' WHEN new.present IS NULL THEN 'removed' ELSE 'changed' END AS kind,
       old.raw AS old_raw, new.raw AS new_raw, old.value AS old_value, new.value AS new_value
FROM old FULL JOIN new USING (target_date, code, metric)
WHERE old.value IS DISTINCT FROM new.value
