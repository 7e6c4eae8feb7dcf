SELECT q.line_id AS quote_line_id, f.line_id AS forecast_line_id, q.target_date, q.code,
       q.delivered_at AS quote_at, f.delivered_at AS forecast_at, sector, price, rating, profit
FROM quote_lines q
LEFT JOIN forecast_lines f
  ON f.target_date = q.target_date AND f.code = q.code AND abs(epoch(f.delivered_at) - epoch(q.delivered_at)) <= 48 * 3600
