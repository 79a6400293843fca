-- uses: csv_records, price_file_headers, read_price_files
WITH kept AS (
    SELECT * FROM read_price_files
    WHERE ticker IS NOT NULL AND trade_date BETWEEN DATE '2010-01-01' AND DATE '2024-12-31'
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY file_id DESC, line_no DESC) = 1
), stated AS (
    SELECT ticker, trade_date, name, fields[list_position(names, name)] AS value
    FROM kept JOIN csv_records USING (file_id, line_no) JOIN price_file_headers USING (file_id),
         unnest(list_distinct(names)) AS header(name)
    WHERE origin = 'prices'
      AND name NOT IN ('', 'Date', 'Ticker', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume')
), carried AS (
    SELECT k.ticker, k.trade_date, name, arg_max(value, s.trade_date) AS value
    FROM kept k JOIN stated s ON s.ticker = k.ticker AND s.trade_date <= k.trade_date
    WHERE value IS NOT NULL
    GROUP BY ALL
), listed AS (
    SELECT ticker, trade_date, list(name ORDER BY name) AS names, list(value ORDER BY name) AS texts
    FROM carried
    GROUP BY ALL
)
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, adj_close,
       last_value(volume IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date) AS volume,
       coalesce(names, []) AS extra_names, coalesce(texts, []) AS extra_values
FROM kept LEFT JOIN listed USING (ticker, trade_date)
