SELECT *, wallets / sum(wallets) OVER (PARTITION BY from_tier) AS share
FROM (
    SELECT coalesce(earlier.tier, 'New') AS from_tier, latest.tier AS to_tier, count(*) AS wallets
    FROM {scored_wallets} AS latest LEFT JOIN {earlier_scored_wallets} AS earlier USING (wallet)
    GROUP BY ALL
)
