-- uses: feature_prices, build_ml_dataset, load_snapshot, fundamental_ratios, sector_zscores
WITH fates AS (
    SELECT ticker,
           CASE WHEN kept.ret_1d IS NOT NULL THEN 'kept'
                WHEN ticker NOT IN (SELECT ticker FROM load_snapshot) THEN 'no_snapshot'
                WHEN day_no <= 60 THEN 'warm_up'
                WHEN day_no > count(*) OVER (PARTITION BY ticker) - 5 THEN 'no_future'
                WHEN z.log_mktcap_sector_z + z.pe_sector_z + z.pb_sector_z + z.ps_sector_z
                     + z.ebitda_mktcap_sector_z + f.div_yield + f.earnings_yield + f.book_to_price
                     + f.sales_to_price + f.eps_growth_proxy IS NULL THEN 'bad_snapshot'
                ELSE 'other' END AS fate
    FROM feature_prices
    JOIN fundamental_ratios f USING (ticker, trade_date)
    JOIN sector_zscores z USING (ticker, trade_date)
    LEFT JOIN build_ml_dataset kept USING (ticker, trade_date)
)
SELECT ticker, count(*) AS n_rows, count(*) FILTER (fate = 'kept') AS n_kept,
       count(*) FILTER (fate = 'no_snapshot') AS n_no_snapshot,
       count(*) FILTER (fate = 'warm_up') AS n_warm_up,
       count(*) FILTER (fate = 'no_future') AS n_no_future,
       count(*) FILTER (fate = 'bad_snapshot') AS n_bad_snapshot,
       count(*) FILTER (fate = 'other') AS n_other
FROM fates
GROUP BY ALL
