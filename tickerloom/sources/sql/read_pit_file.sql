-- uses: csv_records
SELECT line_no, fields[2] AS ticker, dates[1] AS trade_date, numbers[3] AS close_price,
       numbers[4] AS volume, numbers[5] AS reported_eps, numbers[6] AS revenue,
       numbers[7] AS net_income, numbers[8] AS total_debt, numbers[9] AS total_equity,
       fields[10] AS remark, fields[11] AS feed
FROM csv_records
WHERE origin = 'pit' AND line_text <> '' AND len(fields) <= 11 AND fields[1] IS DISTINCT FROM 'Date'
