-- uses: build_ml_dataset, target_outcomes, load_snapshot
SELECT target_name, year(trade_date)::INT AS trade_year, sector, count(*) AS n_rows,
       sum(true_label)::BIGINT AS n_positive, avg(true_label) AS positive_share,
       avg(realized_return) FILTER (true_label = 1) AS positive_mean_return,
       avg(realized_return) FILTER (true_label = 0) AS negative_mean_return
FROM build_ml_dataset JOIN target_outcomes USING (ticker, trade_date) JOIN load_snapshot USING (ticker)
GROUP BY ALL
