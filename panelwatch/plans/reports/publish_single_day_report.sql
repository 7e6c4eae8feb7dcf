SELECT target_date AS report_dates,
       coalesce(COLUMNS(['code', 'name', 'sector']), ''),
       coalesce(COLUMNS(* EXCLUDE (
           target_date, snapshot_day, ordinal, prev_date, code, name, sector, nikkeiurl, quickurl, sbiurl
       )), '') AS "\0_20250728",
       coalesce(COLUMNS(['nikkeiurl', 'quickurl', 'sbiurl']), '')
FROM panel
WHERE target_date = '20250728'
