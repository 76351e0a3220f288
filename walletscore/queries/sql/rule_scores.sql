SELECT wallet, credit_score, risk_category, total_transactions, account_age_days, liquidation_count,
       repay_to_borrow_ratio
FROM {scored_wallets}
