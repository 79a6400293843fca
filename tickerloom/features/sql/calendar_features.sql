-- uses: feature_prices
SELECT ticker, trade_date, (isodow(trade_date) - 1)::INT AS day_of_week,
       month(trade_date)::INT AS month, (day(trade_date + 1) = 1)::INT AS is_month_end,
       (quarter(trade_date + 1) <> quarter(trade_date))::INT AS is_quarter_end
FROM feature_prices
