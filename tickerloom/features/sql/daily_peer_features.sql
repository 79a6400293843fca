-- uses: peer_scores
SELECT * EXCLUDE (peers, sector) FROM peer_scores WHERE peers = 'daily'
