WITH named AS (
    SELECT wallet, nullif(lower(regexp_replace(token, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '') AS token
    FROM {clean_transactions}
),
shares AS (
    SELECT wallet, token, nullif(count(token), 0) / sum(count(token)) OVER (PARTITION BY wallet) AS share
    FROM named
    GROUP BY wallet, token
)
SELECT wallet, count(token) AS tokens, first(token ORDER BY share DESC NULLS LAST, token) AS top_token,
       max(share) AS top_share, sum(share * share) AS concentration
FROM shares
GROUP BY wallet
