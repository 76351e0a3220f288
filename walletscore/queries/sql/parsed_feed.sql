-- The main feed with its stripped fields, and its amount and time where they are readable.
SELECT *,
       CASE WHEN regexp_full_match(amount_text, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
            THEN amount_text::DOUBLE END AS read_amount,
       CASE WHEN regexp_full_match(time_text, '\d{1,10}') THEN make_timestamp(time_text::BIGINT * 1000000)
            WHEN regexp_full_match(
                time_text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS read_time
FROM (
    SELECT * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at),
           regexp_replace(user_wallet, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS wallet_text,
           regexp_replace(tx_action, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS action_text,
           regexp_replace(amount, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS amount_text,
           regexp_replace(tx_timestamp, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS time_text
    FROM lending_txns
)
