-- uses: csv_records, price_file_headers
WITH lines AS (
    SELECT file_id, line_no, line_no > header_line AND line_text <> '' AS is_data,
           is_data AND (fields IS NULL OR len(fields) > len(names)) AS is_malformed,
           coalesce(array_to_string([
               name FOR name IN ['Date', 'Ticker', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']
               IF NOT list_contains(names, name)
           ], ','), '') AS missing_columns
    FROM csv_records JOIN price_file_headers USING (file_id)
)
SELECT file_id,
       CASE WHEN missing_columns <> '' THEN 'missing_columns'
            WHEN bool_or(is_malformed) THEN 'malformed'
            WHEN NOT bool_or(is_data) THEN 'empty'
            ELSE 'ok' END AS status,
       missing_columns,
       count(*) FILTER (is_data) AS n_lines,
       count(*) FILTER (is_malformed) AS n_malformed,
       min(line_no) FILTER (is_malformed) AS first_malformed_line
FROM lines
GROUP BY file_id, missing_columns
