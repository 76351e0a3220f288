-- The price that counts for each token and instant.
SELECT token, quoted_at, arg_max(price, quote_id) AS price
FROM (
    SELECT * REPLACE (lower(regexp_replace(token, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS token,
                      quoted_at AT TIME ZONE 'UTC' AS quoted_at)
    FROM token_prices
)
WHERE isfinite(price) AND price > 0 AND token NOT IN ('', 'unknown')
GROUP BY token, quoted_at
