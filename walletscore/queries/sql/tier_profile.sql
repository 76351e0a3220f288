SELECT tier, count(*) AS wallets, avg(credit_score) AS mean_score, avg(account_age_days) AS mean_age_days,
       avg(total_transactions) AS mean_transactions, avg(repay_to_borrow_ratio) AS mean_repay_ratio,
       avg(liquidation_count) AS mean_liquidations
FROM {scored_wallets}
GROUP BY tier
