-- uses: load_pit_attributes
SELECT ticker, trade_date AS known_on, count(*) OVER t AS n_dates, * EXCLUDE (ticker, trade_date)
FROM load_pit_attributes
WINDOW t AS (PARTITION BY ticker)
QUALIFY trade_date = max(trade_date) OVER t
