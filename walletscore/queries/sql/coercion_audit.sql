WITH feed AS {parsed_feed},
checked AS (
    SELECT tx_id, 'user_wallet' AS field, user_wallet AS raw_value, wallet_text AS text, NULL AS fault FROM feed
    UNION ALL
    SELECT tx_id, 'tx_action', tx_action, action_text, NULL FROM feed
    UNION ALL
    SELECT tx_id, 'amount', amount, amount_text,
           CASE WHEN read_amount IS NULL THEN 'unreadable' WHEN isinf(read_amount) THEN 'infinite'
                WHEN read_amount < 0 THEN 'negative' END
    FROM feed
    UNION ALL
    SELECT tx_id, 'tx_timestamp', tx_timestamp, time_text, CASE WHEN read_time IS NULL THEN 'unreadable' END FROM feed
)
SELECT tx_id, field, CASE WHEN text IS NULL THEN 'missing' WHEN text = '' THEN 'blank' ELSE fault END AS problem,
       raw_value
FROM checked
WHERE problem IS NOT NULL
