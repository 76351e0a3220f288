SELECT wallet, credit_score, risk_category,
       liquidation_count >= 1 AS liquidated,
       liquidation_count >= 2 AS liquidated_repeatedly,
       borrow_count > 0 AND repay_to_borrow_ratio < 0.8 AS low_repayment,
       borrow_count > 0 AND repay_count = 0 AS never_repaid,
       transaction_regularity > 0.9 AS bot_like,
       liquidated::INT + liquidated_repeatedly::INT + low_repayment::INT + never_repaid::INT + bot_like::INT AS signs
FROM {scored_wallets}
WHERE signs > 0
