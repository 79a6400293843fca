-- uses: peer_scores
SELECT ticker, trade_date, COLUMNS('_rank$') FROM peer_scores WHERE peers = 'pooled'
