SELECT target_date, snapshot_day, ordinal, prev_date,
       (snapshot_day - strptime(prev_date, '%Y%m%d')::DATE)::INT AS gap_days,
       count(*) AS n_rows, count(DISTINCT code) AS n_codes
FROM consensus_url LEFT JOIN snapshots USING (target_date)
WHERE target_date IS NOT NULL
GROUP BY ALL
