WITH typed AS (
    SELECT event_id, network, protocol, tx_hash, payload.token AS token,
           lower(regexp_replace(account_address, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS wallet,
           lower(regexp_replace(payload.on_behalf_of, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS on_behalf_of,
           coalesce(lower(regexp_replace(method_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), 'none') AS action,
           CASE WHEN NOT isnan(payload.amount) THEN payload.amount ELSE 0 END AS amount,
           CASE WHEN block_timestamp BETWEEN 0 AND 9999999999 THEN make_timestamp(block_timestamp * 1000000)
                ELSE TIMESTAMP '2025-01-01' END AS ts
    FROM chain_events
    WHERE account_address IS NOT NULL
)
SELECT event_id, wallet, action, amount, ts, date, hour, day_of_week, action_category,
       token, on_behalf_of, network, protocol, tx_hash
FROM {calendar_and_category}
