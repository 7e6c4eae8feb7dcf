SELECT file_path, delivered_at, count(*) AS n_lines,
       count(*) FILTER (verdict = 'good') AS n_good,
       count(*) FILTER (verdict = 'skipped') AS n_skipped,
       count(*) FILTER (verdict = 'bad') AS n_bad,
       count(DISTINCT code) FILTER (verdict = 'good') AS n_codes,
       (make_timestamp(epoch_us(delivered_at))::DATE - snapshot_day)::INT AS days_late,
       CASE WHEN snapshot_day IS NULL THEN 'bad_path'
            WHEN n_good = 0 THEN 'unusable'
            WHEN bool_or(in_use) THEN 'in_use'
            ELSE 'superseded' END AS status
FROM lines LEFT JOIN (SELECT line_id, in_use FROM good_lines) USING (line_id)
GROUP BY file_path, delivered_at, snapshot_day
