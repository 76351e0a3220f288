SELECT date, count(*) AS transactions, count(DISTINCT wallet) AS wallets,
       count(*) FILTER (received_at >= TIMESTAMP '2024-07-01') AS added_transactions,
       CASE added_transactions WHEN transactions THEN 'new' WHEN 0 THEN 'kept' ELSE 'restated' END AS outcome
FROM {clean_transactions}
GROUP BY date
