-- uses: csv_records, price_file_headers, validate_price_files
SELECT file_id, line_no,
       fields[list_position(names, 'Ticker')] AS ticker,
       dates[list_position(names, 'Date')] AS trade_date,
       numbers[list_position(names, 'Open')] AS open_price,
       numbers[list_position(names, 'High')] AS high_price,
       numbers[list_position(names, 'Low')] AS low_price,
       numbers[list_position(names, 'Close')] AS close_price,
       numbers[list_position(names, 'Adj Close')] AS adj_close,
       numbers[list_position(names, 'Volume')] AS volume
FROM csv_records JOIN price_file_headers USING (file_id) JOIN validate_price_files USING (file_id)
WHERE status = 'ok' AND line_no > header_line AND line_text <> ''
