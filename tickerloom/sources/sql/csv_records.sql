-- Every CSV line with its fields as text, as numbers and as dates. Broken quoting gives nulls.
WITH lines AS (
    SELECT 'prices' AS origin, file_id, line_no, line_text FROM price_file_lines
    UNION ALL
    SELECT 'pit', NULL, line_no, line_text FROM pit_file_lines
), split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
               nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM lines
)
SELECT *,
       [CASE WHEN regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast(f AS DOUBLE))
             THEN try_cast(f AS DOUBLE) END FOR f IN fields] AS numbers,
       [CASE WHEN regexp_full_match(f, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND f NOT LIKE '%0000-%'
             THEN try_cast(f AS DATE) END FOR f IN fields] AS dates
FROM split
