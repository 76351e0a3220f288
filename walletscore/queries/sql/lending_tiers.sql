SELECT wallet, credit_score, tier,
       CASE tier WHEN 'Premium' THEN 'quarterly' WHEN 'Standard' THEN 'monthly' WHEN 'Caution' THEN 'weekly'
                 ELSE 'daily' END AS review_cadence
FROM {scored_wallets}
