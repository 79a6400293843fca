-- uses: load_prices, load_pit_attributes
SELECT p.* EXCLUDE (line_no, feed), p.feed AS feed_x,
       a.* EXCLUDE (ticker, trade_date, feed), a.feed AS feed_y
FROM load_prices p LEFT JOIN load_pit_attributes a USING (ticker, trade_date)
