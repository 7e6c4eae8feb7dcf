WITH
-- The 27 metrics in report order, with their labels and whether they are percent metrics.
catalog (slot, metric, label, is_percent) AS (VALUES
    (1, 'price', '株価', false),
    (2, 'per', '予想PER', false),
    (3, 'yield_rate', '予想配当利回り', true),
    (4, 'pbr', 'PBR（実績）', false),
    (5, 'roe_n', 'ROE（予想）', true),
    (6, 'earning_yield', '株式益回り（予想）', true),
    (7, 'sales_growth', '増収率', true),
    (8, 'op_profit_growth', '経常増益率', true),
    (9, 'op_margin', '売上高経常利益率', true),
    (10, 'roe_s', 'ROE', true),
    (11, 'roa', 'ROA', true),
    (12, 'equity_ratio', '株主資本比率', true),
    (13, 'dividend_payout', '配当性向', true),
    (14, 'rating', 'レーティング', false),
    (15, 'sales', '売上高予想', false),
    (16, 'profit', '経常利益予想', false),
    (17, 'scale', '規模', false),
    (18, 'cheap', '割安度', false),
    (19, 'growth', '成長', false),
    (20, 'profitab', '収益性', false),
    (21, 'safety', '安全性', false),
    (22, 'risk', 'リスク', false),
    (23, 'return_rate', 'リターン', false),
    (24, 'liquidity', '流動性', false),
    (25, 'trend', 'トレンド', false),
    (26, 'forex', '為替', false),
    (27, 'technical', 'テクニカル', false)
),

-- Current rows: of each date and code, the one stored last.
listings AS (
    FROM consensus_url WHERE target_date IS NOT NULL AND code IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY target_date, code)
),
quotes AS (
    SELECT * RENAME (roe AS roe_n) FROM nikkei_reports WHERE target_date IS NOT NULL AND code IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY target_date, code)
),
ratios AS (
    SELECT * RENAME (roe AS roe_s) FROM sbi_reports WHERE target_date IS NOT NULL AND code IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY target_date, code)
),
forecasts AS (
    FROM moneyworld_reports WHERE target_date IS NOT NULL AND code IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY target_date, code)
),

-- Real dates, and the snapshots: the real dates of the stock list.
real_dates AS (
    SELECT strftime(moment, '%Y%m%d') AS target_date, moment::DATE AS snapshot_day
    FROM range(DATE '1900-01-01', DATE '2200-01-01', INTERVAL 1 DAY) AS days (moment)
),
snapshots AS (
    SELECT *, (row_number() OVER in_order)::INT AS ordinal, lag(target_date) OVER in_order AS prev_date
    FROM real_dates SEMI JOIN consensus_url USING (target_date)
    WINDOW in_order AS (ORDER BY target_date)
),
newest AS (SELECT max(ordinal) AS ordinal FROM snapshots),

-- The panel, wide and cell by cell.
panel AS (
    SELECT * EXCLUDE (row_id)
    FROM listings
    JOIN snapshots USING (target_date)
    LEFT JOIN quotes USING (target_date, code)
    LEFT JOIN ratios USING (target_date, code)
    LEFT JOIN forecasts USING (target_date, code)
),
panel_texts AS (
    FROM (SELECT * EXCLUDE (nikkeiurl, quickurl, sbiurl, snapshot_day) FROM panel)
    UNPIVOT INCLUDE NULLS (raw FOR metric IN (COLUMNS(* EXCLUDE (target_date, ordinal, prev_date, code, name, sector))))
),
provider_texts AS (
    FROM quotes UNPIVOT INCLUDE NULLS (raw FOR metric IN (COLUMNS(* EXCLUDE (row_id, target_date, code, sector))))
    UNION ALL BY NAME
    FROM ratios UNPIVOT INCLUDE NULLS (raw FOR metric IN (COLUMNS(* EXCLUDE (row_id, target_date, code))))
    UNION ALL BY NAME
    FROM forecasts UNPIVOT INCLUDE NULLS (raw FOR metric IN (COLUMNS(* EXCLUDE (row_id, target_date, code))))
),

-- Delivered lines, the good ones among them, and the ones in use.
split_lines AS (
    SELECT *,
           regexp_extract(file_path, '^(consensus_url|nikkei_reports|moneyworld_reports)/([0-9]{8})\.csv$', ['feed', 'day']) AS path,
           regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",\n]*),', 1) AS pieces
    FROM (SELECT DISTINCT * FROM csv_lines)
),
lines AS (
    SELECT line_id, file_path, delivered_at, path.feed AS table_name, target_date, snapshot_day,
           [nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '') FOR piece IN pieces] AS f,
           f[1] AS code,
           CASE WHEN coalesce(raw_line, '') = '' OR regexp_matches(raw_line, '^\x{FEFF}?code,') THEN 'skipped'
                WHEN target_date IS NOT NULL AND array_to_string(pieces, ',') = raw_line AND code IS NOT NULL
                     AND len(f) = CASE table_name WHEN 'consensus_url' THEN 5 WHEN 'nikkei_reports' THEN 8 ELSE 15 END
                THEN 'good'
                ELSE 'bad' END AS verdict
    FROM split_lines LEFT JOIN real_dates ON target_date = path.day
),
good_lines AS (
    SELECT *,
           delivered_at = max(delivered_at) OVER (PARTITION BY file_path)
           AND line_id = max(line_id) OVER (PARTITION BY file_path, delivered_at, code) AS in_use
    FROM lines WHERE verdict = 'good'
),
listing_lines AS (
    SELECT line_id, table_name, target_date, delivered_at, in_use, code,
           f[2] AS name, f[3] AS nikkeiurl, f[4] AS quickurl, f[5] AS sbiurl
    FROM good_lines WHERE table_name = 'consensus_url'
),
quote_lines AS (
    SELECT line_id, table_name, target_date, delivered_at, in_use, code, f[2] AS sector,
           f[3] AS price, f[4] AS per, f[5] AS yield_rate, f[6] AS pbr, f[7] AS roe_n, f[8] AS earning_yield
    FROM good_lines WHERE table_name = 'nikkei_reports'
),
forecast_lines AS (
    SELECT line_id, table_name, target_date, delivered_at, in_use, code, f[2] AS rating, f[3] AS sales, f[4] AS profit,
           f[5] AS scale, f[6] AS cheap, f[7] AS growth, f[8] AS profitab, f[9] AS safety, f[10] AS risk,
           f[11] AS return_rate, f[12] AS liquidity, f[13] AS trend, f[14] AS forex, f[15] AS technical
    FROM good_lines WHERE table_name = 'moneyworld_reports'
),
delivered_listings AS (SELECT * EXCLUDE (line_id, table_name, delivered_at, in_use) FROM listing_lines WHERE in_use),
delivered_quotes AS (SELECT * EXCLUDE (line_id, table_name, delivered_at, in_use) FROM quote_lines WHERE in_use),
delivered_forecasts AS (SELECT * EXCLUDE (line_id, table_name, delivered_at, in_use) FROM forecast_lines WHERE in_use),
delivered_texts AS (
    FROM delivered_quotes UNPIVOT INCLUDE NULLS (raw FOR metric IN (COLUMNS(* EXCLUDE (target_date, code, sector))))
    UNION ALL BY NAME
    FROM delivered_forecasts UNPIVOT INCLUDE NULLS (raw FOR metric IN (COLUMNS(* EXCLUDE (target_date, code))))
),
reloaded_quotes AS (
    SELECT * EXCLUDE (row_id), 'stored' AS origin FROM quotes ANTI JOIN delivered_quotes USING (target_date)
    UNION ALL BY NAME
    SELECT *, 'delivered' AS origin FROM delivered_quotes
),

-- Pages, cut before every cell or row tag; a figure is four such pieces in a row.
fetches AS (SELECT DISTINCT * FROM sbi_pages),
page_pieces AS (
    SELECT page_id, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece
    FROM (
        SELECT page_id,
               string_split(regexp_replace(regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g'),
                                           '(?i)</?t[hdr][\s>]', chr(31) || '\0', 'g'), chr(31)) AS pieces
        FROM fetches
    )
),
page_tags AS (
    SELECT page_id, place, lower(regexp_extract(piece, '^<(/?\w+)[^<>]*>', 1)) AS tag,
           regexp_matches(piece, '^<[^<>]*>[\t-\r\pZ\x{FEFF}]*$') AS bare,
           regexp_replace(replace(regexp_replace(piece, '<[^<>]*>', '', 'g'), '&nbsp;', ' '),
                          '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g') AS content
    FROM page_pieces
),
page_headings AS (
    SELECT page_id, place, content AS label,
           CASE WHEN lead(bare) OVER w AND lead(tag, 2) OVER w = 'td' AND lead(tag, 3) OVER w = '/td'
                THEN nullif(lead(content, 2) OVER w, '') END AS raw
    FROM page_tags WINDOW w AS (PARTITION BY page_id ORDER BY place)
    QUALIFY tag = 'th' AND lead(tag) OVER w = '/th'
),
page_texts AS (
    SELECT page_id, metric, raw FROM page_headings JOIN catalog USING (label) WHERE slot BETWEEN 7 AND 13
    QUALIFY place = min(place) OVER (PARTITION BY page_id, metric)
),
page_figures AS (
    SELECT page_id, target_date, code, fetched_at, http_status,
           max(raw) FILTER (metric = 'sales_growth') AS sales_growth,
           max(raw) FILTER (metric = 'op_profit_growth') AS op_profit_growth,
           max(raw) FILTER (metric = 'op_margin') AS op_margin,
           max(raw) FILTER (metric = 'roe_s') AS roe_s,
           max(raw) FILTER (metric = 'roa') AS roa,
           max(raw) FILTER (metric = 'equity_ratio') AS equity_ratio,
           max(raw) FILTER (metric = 'dividend_payout') AS dividend_payout,
           count(raw)::INT AS n_found
    FROM fetches LEFT JOIN page_texts USING (page_id) GROUP BY ALL
),
scraped_ratios AS (
    SELECT * EXCLUDE (fetched_at, http_status, n_found) FROM page_figures WHERE http_status = 200 AND n_found > 0
    QUALIFY row_number() OVER (PARTITION BY target_date, code ORDER BY fetched_at DESC, page_id DESC) = 1
),

-- Saved sheets: their metric columns and the cells under them.
sheet_headings AS (
    SELECT sheet_id, generate_subscripts(cells, 1)::INT AS col_no, unnest(cells) AS heading,
           list_position(cells, 'コード') AS code_col_no
    FROM sheet_rows WHERE row_no = 1
),
sheet_columns AS (
    SELECT sheet_id, col_no, code_col_no, metric, is_percent, heading[-8:] AS target_date
    FROM sheet_headings JOIN catalog ON label = regexp_extract(heading, '^(.*)_[0-9]{8}$', 1)
),
sheet_texts AS (
    SELECT sheet_id, row_no, col_no, saved_at, nullif(cells[code_col_no], '') AS code, metric, is_percent, target_date,
           cells[col_no] AS raw
    FROM sheet_rows JOIN sheet_columns USING (sheet_id) WHERE row_no > 1
),

-- How each text that occurs anywhere reads: as a plain number, as a percent, and so as a cell's value.
stored_texts AS (
    SELECT unnest(list_value(*COLUMNS(* EXCLUDE (row_id, target_date, code, sector)))) AS raw FROM nikkei_reports
    UNION SELECT unnest(list_value(*COLUMNS(* EXCLUDE (row_id, target_date, code)))) FROM sbi_reports
    UNION SELECT unnest(list_value(*COLUMNS(* EXCLUDE (row_id, target_date, code)))) FROM moneyworld_reports
),
respellings AS (
    SELECT raw,
           regexp_replace(regexp_replace(translate(raw, '０１２３４５６７８９．，％＋－−▲△', '0123456789.,%+----'),
                                         '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g'),
                          '([0-9%])[倍※]+(%?)$', '\1\2') AS repaired
    FROM stored_texts
),
texts AS (
    SELECT unnest([raw, repaired, replace(raw, ',', '')]) AS raw FROM respellings
    UNION SELECT raw FROM delivered_texts UNION SELECT raw FROM page_texts UNION SELECT raw FROM sheet_texts
),
readings AS (
    SELECT raw, if(isfinite(plain), plain, NULL) AS plain, if(isfinite(leading_number), leading_number / 100, NULL) AS fraction
    FROM (
        SELECT raw,
               CASE WHEN regexp_full_match(raw, '[\t-\r ]*[+-]?((\d+|\d{1,3}(,\d{3})+)(\.\d*)?|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
                    THEN try_cast(regexp_replace(raw, '[\t-\r ,]', '', 'g') AS DOUBLE) END AS plain,
               CASE WHEN regexp_matches(raw, '%[\t-\r\pZ\x{FEFF}]*$')
                    THEN try_cast(regexp_extract(regexp_replace(raw, '%', ''),
                                                 '^[\t-\r\pZ\x{FEFF}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE)
                    END AS leading_number
        FROM texts
    )
),
text_values AS (
    SELECT *, coalesce(regexp_replace(try_cast(value::VARCHAR AS DECIMAL(38, 2))::VARCHAR, '\.?0{0,2}$', ''), nullif(raw, '')) AS display
    FROM (
        SELECT raw, false AS is_percent, plain AS value FROM readings
        UNION ALL SELECT raw, true, coalesce(fraction, plain) FROM readings
    )
),

-- The panel's values, their pairs with the previous snapshot, and price returns.
cells AS (
    SELECT * EXCLUDE (label) FROM panel_texts JOIN catalog USING (metric) LEFT JOIN text_values USING (raw, is_percent)
),
numbers AS (
    FROM (SELECT target_date, ordinal, code, name, sector, metric, value FROM cells)
    PIVOT (max(value) FOR metric IN (
        price, per, yield_rate, pbr, roe_n, earning_yield,
        sales_growth, op_profit_growth, op_margin, roe_s, roa, equity_ratio, dividend_payout,
        rating, sales, profit, scale, cheap, growth, profitab, safety, risk, return_rate, liquidity, trend, forex, technical
    ))
),
steps AS (
    SELECT new.code, new.name, new.sector, new.metric, new.target_date, new.prev_date, new.ordinal,
           new.value, old.value AS prev_value,
           CASE WHEN new.value > old.value THEN 'up' WHEN new.value < old.value THEN 'down' END AS direction,
           new.name IS NOT DISTINCT FROM old.name AND new.sector IS NOT DISTINCT FROM old.sector AS same_identity
    FROM cells new JOIN cells old ON old.code = new.code AND old.metric = new.metric AND old.target_date = new.prev_date
    WHERE new.value IS NOT NULL AND old.value IS NOT NULL
),
colors (sign, direction, color) AS (VALUES (1, 'up', '#f4cccc'), (-1, 'down', '#cfe2f3')),
prices AS (SELECT code, target_date, ordinal, value AS price FROM cells WHERE metric = 'price' AND value > 0),
price_returns AS (
    SELECT target_date, prev_date, ordinal, code, name, sector, value AS price, prev_value AS prev_price,
           value / prev_value - 1 AS price_return
    FROM steps WHERE metric = 'price' AND value > 0 AND prev_value > 0
),
plausible_returns AS (FROM price_returns WHERE price_return BETWEEN -0.4 AND 0.6)
