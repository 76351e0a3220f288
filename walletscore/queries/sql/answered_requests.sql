SELECT request_id, lender, wallet_address, wallet IS NOT NULL AS found, credit_score, tier, review_cadence
FROM score_requests LEFT JOIN {lending_tiers} ON wallet_address = wallet
