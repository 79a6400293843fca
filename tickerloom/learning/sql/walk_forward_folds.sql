-- uses: ordered_dataset
SELECT fold, ticker, trade_date, ordinal,
       if(ordinal < n_rows - (4 - fold) * n_test, 'train', 'test') AS fold_role
FROM (SELECT *, n_rows // 4 AS n_test, unnest([1, 2, 3]) AS fold FROM ordered_dataset)
WHERE n_test > 0 AND ordinal < n_rows - (3 - fold) * n_test
