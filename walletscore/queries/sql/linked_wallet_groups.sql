WITH RECURSIVE edges AS {wallet_links},
reached (wallet, origin) AS (
    SELECT wallet, wallet FROM edges
    UNION
    SELECT neighbour, origin FROM reached JOIN edges USING (wallet) WHERE origin < neighbour
)
SELECT wallet, group_wallet, count(*) OVER (PARTITION BY group_wallet) AS group_size, neighbours
FROM (SELECT wallet, min(origin) AS group_wallet FROM reached GROUP BY wallet)
JOIN (SELECT wallet, count(*) AS neighbours FROM edges GROUP BY wallet) USING (wallet)
