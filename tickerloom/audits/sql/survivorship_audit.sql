-- uses: feature_prices, load_snapshot
WITH members AS (
    SELECT DISTINCT ticker, trade_date, true AS is_member
    FROM index_membership JOIN (SELECT DISTINCT trade_date FROM feature_prices)
      ON coalesce(added_on <= trade_date, true) AND coalesce(trade_date < removed_on, true)
    WHERE ticker IS NOT NULL
), flagged AS (
    SELECT trade_date, is_member, day_no IS NOT NULL AS is_priced,
           ticker IN (SELECT ticker FROM load_snapshot) AS is_listed
    FROM members FULL JOIN feature_prices USING (ticker, trade_date)
)
SELECT trade_date, count(is_member) AS n_members,
       count(is_member) FILTER (NOT is_priced) AS n_unpriced,
       count(is_member) FILTER (is_priced AND NOT is_listed) AS n_without_snapshot,
       count(is_member) FILTER (is_priced AND is_listed) AS n_usable,
       count(*) - count(is_member) AS n_outsiders
FROM flagged
GROUP BY ALL
