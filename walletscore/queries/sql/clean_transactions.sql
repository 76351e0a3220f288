WITH typed AS (
    SELECT tx_id, lower(wallet_text) AS wallet, coalesce(lower(action_text), 'none') AS action,
           coalesce(read_amount, 0) AS amount, coalesce(read_time, TIMESTAMP '2025-01-01') AS ts, token, received_at
    FROM {parsed_feed}
    WHERE user_wallet IS NOT NULL
)
SELECT tx_id, wallet, action, amount, ts, date, hour, day_of_week, action_category, token, received_at
FROM {calendar_and_category}
