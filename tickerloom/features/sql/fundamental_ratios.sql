-- uses: feature_prices, load_snapshot
SELECT ticker, trade_date, CASE WHEN market_cap > 0 THEN ln(market_cap) END AS log_mktcap,
       pe, pb, ps, div_yield, ebitda / nullif(market_cap, 0) AS ebitda_to_mktcap,
       (adj_close - low_52w) / nullif(high_52w - low_52w, 0) AS price_pos_in_52w,
       1 / nullif(pe, 0) AS earnings_yield, 1 / nullif(pb, 0) AS book_to_price,
       1 / nullif(ps, 0) AS sales_to_price, eps * pb / nullif(adj_close, 0) AS roe_proxy,
       CASE WHEN pb IS NOT NULL THEN greatest(pb - 1, 0) END AS debt_to_equity_proxy,
       CASE WHEN day_no > 1 AND eps <> 0 THEN 0::DOUBLE END AS eps_growth_proxy
FROM feature_prices LEFT JOIN load_snapshot USING (ticker)
