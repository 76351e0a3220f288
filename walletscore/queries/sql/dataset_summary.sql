SELECT (SELECT count(*) FROM lending_txns) AS raw_rows,
       (SELECT count(*) FROM lending_txns WHERE user_wallet IS NULL) AS dropped_rows,
       count(*) AS total_transactions, count(DISTINCT wallet) AS unique_wallets,
       min(ts) AS first_transaction, max(ts) AS last_transaction
FROM {clean_transactions}
