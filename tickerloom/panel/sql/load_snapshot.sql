WITH bare AS (
    SELECT symbol AS ticker, sector,
           regexp_replace(
               COLUMNS('^(pe|div_yield|eps|low_52w|high_52w|market_cap|ebitda|ps|pb)$'), '[$,]', '', 'g')
    FROM company_snapshot
    WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY line_no) = 1
), parsed AS (
    SELECT ticker, sector,
           try_cast(regexp_extract(
               COLUMNS(* EXCLUDE (ticker, sector)),
               '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$') AS DOUBLE)
    FROM bare
)
SELECT ticker, sector,
       nullif(nullif(COLUMNS(* EXCLUDE (ticker, sector)), 'inf'::DOUBLE), '-inf'::DOUBLE)
FROM parsed
