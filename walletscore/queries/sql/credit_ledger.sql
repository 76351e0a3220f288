WITH deliveries AS (
    SELECT * EXCLUDE (received_at), min(received_at) AS received_at FROM lending_txns GROUP BY ALL
),
entries AS (
    SELECT tx_id, lower(wallet_text) AS wallet,
           CASE WHEN lower(action_text) LIKE '%liquidat%' THEN 'liquidation'
                WHEN lower(action_text) LIKE '%flash%' THEN 'flashloan'
                WHEN lower(action_text) LIKE '%repay%' THEN 'repay'
                WHEN regexp_matches(lower(action_text), 'withdraw|redeem') THEN 'withdraw'
                WHEN lower(action_text) LIKE '%borrow%' THEN 'borrow'
                WHEN regexp_matches(lower(action_text), 'deposit|supply|lend') THEN 'deposit' END AS kind,
           coalesce(nullif(lower(regexp_replace(token, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), ''), 'unknown')
               AS token,
           coalesce(read_amount, 0) AS amount,
           CASE WHEN read_time > TIMESTAMP '1970-01-01' THEN read_time END AS ts
    FROM (WITH lending_txns AS (SELECT * FROM deliveries) SELECT * FROM {parsed_feed})
    WHERE user_wallet IS NOT NULL
)
SELECT entries.*,
       CASE WHEN wallet = '' THEN 'no_wallet' WHEN isinf(amount) OR amount <= 0 THEN 'bad_amount'
            WHEN ts IS NULL THEN 'no_time' ELSE 'booked' END AS status,
       price, CASE WHEN status = 'booked' THEN amount * price END AS value
FROM entries ASOF LEFT JOIN {usable_quotes} AS quotes ON entries.token = quotes.token AND ts >= quoted_at
WHERE kind IS NOT NULL
