-- Every link between two wallets, in both directions.
WITH links AS (
    SELECT wallet, on_behalf_of AS neighbour
    FROM {normalize_chain_events}
    WHERE wallet <> '' AND on_behalf_of <> '' AND wallet <> on_behalf_of
)
SELECT wallet, neighbour FROM links UNION SELECT neighbour, wallet FROM links
