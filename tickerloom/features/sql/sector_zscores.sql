-- uses: peer_scores
SELECT ticker, trade_date, sector, COLUMNS('_sector_z$') FROM peer_scores WHERE peers = 'pooled'
