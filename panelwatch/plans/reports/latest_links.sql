SELECT code, target_date, name, nikkeiurl, quickurl, sbiurl
FROM listings SEMI JOIN real_dates USING (target_date)
QUALIFY target_date = max(target_date) OVER (PARTITION BY code)
