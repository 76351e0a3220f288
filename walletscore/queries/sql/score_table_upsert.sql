SELECT wallet, latest.credit_score, latest.risk_category,
       earlier.credit_score AS previous_score, earlier.risk_category AS previous_category,
       CASE WHEN previous_score IS NULL THEN 'inserted'
            WHEN previous_score = latest.credit_score AND previous_category = latest.risk_category THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM {scored_wallets} AS latest LEFT JOIN {earlier_scored_wallets} AS earlier USING (wallet)
