SELECT target_date, code, metric, written.raw, repaired, meant.value
FROM provider_texts
JOIN catalog USING (metric)
JOIN respellings USING (raw)
JOIN text_values written USING (raw, is_percent)
JOIN text_values meant ON meant.raw = repaired AND meant.is_percent = written.is_percent
WHERE written.value IS NULL AND meant.value IS NOT NULL
