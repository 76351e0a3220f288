SELECT wallet, total_transactions, first_transaction, last_transaction, total_volume, avg_transaction_size,
       transaction_size_std, min_transaction_size, max_transaction_size, unique_actions, account_age_days,
       avg_transactions_per_day
FROM {wallet_features}
