WITH history AS (
    SELECT request_id AS wallet, ts, amount, action_category
    FROM score_requests JOIN {clean_transactions} AS clean ON wallet_address = clean.wallet AND ts < requested_at
)
SELECT request_id, requested_at AT TIME ZONE 'UTC' AS requested_at,
       coalesce(total_transactions, 0) AS total_transactions, credit_score, risk_category, last_transaction
FROM score_requests LEFT JOIN {scores_of_history} ON request_id = wallet
