SELECT request_id, wallet_address, wallet IS NOT NULL AS found, scores.* EXCLUDE (wallet),
       CASE WHEN credit_score >= 800
                THEN 'Excellent credit profile with strong repayment history and responsible DeFi usage'
            WHEN credit_score >= 600 THEN 'Good credit profile with generally responsible behavior'
            WHEN credit_score >= 400 THEN 'Fair credit profile with some risk indicators'
            WHEN credit_score >= 0 THEN 'Poor credit profile with significant risk factors' END AS interpretation
FROM score_requests LEFT JOIN {rule_scores} AS scores ON wallet_address = wallet
