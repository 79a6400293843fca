-- Each price file's first line, with its names trimmed.
-- uses: csv_records
SELECT file_id, line_no AS header_line, coalesce([trim(f, ' ') FOR f IN fields], []) AS names
FROM csv_records
WHERE origin = 'prices'
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1
