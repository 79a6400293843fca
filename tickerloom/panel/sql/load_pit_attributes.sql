-- uses: read_pit_file
WITH standing AS (
    SELECT * EXCLUDE (line_no, close_price, volume)
    FROM read_pit_file
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY line_no DESC) = 1
)
SELECT ticker, trade_date,
       last_value(COLUMNS(* EXCLUDE (ticker, trade_date)) IGNORE NULLS)
           OVER (PARTITION BY ticker ORDER BY trade_date)
FROM standing
