SELECT target_date, code, metric, provider_texts.raw, standard.fraction AS standard_value, grouped.fraction AS grouped_value
FROM provider_texts
JOIN catalog USING (metric)
JOIN readings standard ON standard.raw = provider_texts.raw
JOIN readings grouped ON grouped.raw = replace(provider_texts.raw, ',', '')
WHERE is_percent AND standard.fraction <> grouped.fraction
