-- Each measure's z-score and mean rank, against all dates ('pooled') and within its own ('daily').
-- uses: fundamental_ratios, load_snapshot
WITH measured AS (
    SELECT ticker, trade_date, sector,
           unnest(['size', 'pe', 'pb', 'ps', 'ebitda', 'value']) AS measure,
           unnest([log_mktcap, f.pe, f.pb, f.ps, ebitda_to_mktcap, -earnings_yield]) AS x
    FROM fundamental_ratios f LEFT JOIN load_snapshot USING (ticker)
), scored AS (
    SELECT ticker, trade_date, sector, peers, measure,
           CASE WHEN sector IS NOT NULL AND min(x) OVER s < max(x) OVER s
                THEN (x - avg(x) OVER s) / stddev_samp(x) OVER s END AS z,
           CASE WHEN x IS NOT NULL THEN (rank() OVER r + count(*) OVER r) / 2 END AS mean_rank
    FROM (SELECT *, unnest(['pooled', 'daily']) AS peers, unnest([NULL, trade_date]) AS peer_date
          FROM measured)
    WINDOW s AS (PARTITION BY peer_date, measure, sector),
           r AS (PARTITION BY peer_date, measure ORDER BY x NULLS LAST)
)
SELECT peers, ticker, trade_date, sector,
       max(z) FILTER (measure = 'size') AS log_mktcap_sector_z,
       max(z) FILTER (measure = 'pe') AS pe_sector_z,
       max(z) FILTER (measure = 'pb') AS pb_sector_z,
       max(z) FILTER (measure = 'ps') AS ps_sector_z,
       max(z) FILTER (measure = 'ebitda') AS ebitda_mktcap_sector_z,
       max(mean_rank) FILTER (measure = 'size') AS mktcap_rank,
       max(mean_rank) FILTER (measure = 'pe') AS pe_rank,
       max(mean_rank) FILTER (measure = 'pb') AS pb_rank,
       max(mean_rank) FILTER (measure = 'value') AS value_rank
FROM scored
GROUP BY ALL
