-- uses: build_ml_dataset
SELECT row_number() OVER (ORDER BY trade_date, ticker) - 1 AS ordinal, count(*) OVER () AS n_rows, *
FROM build_ml_dataset
