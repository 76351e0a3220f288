WITH history AS (
    SELECT struct_pack(network, protocol := coalesce(protocol, 'unknown'), address := events.wallet) AS wallet,
           ts, amount, action_category
    FROM {normalize_chain_events} AS events
)
SELECT wallet.network AS network, wallet.protocol AS protocol, sum(total_transactions)::BIGINT AS transactions,
       count(*) AS wallets, count(*) FILTER (liquidation_count > 0) AS liquidated_wallets,
       avg(credit_score) AS mean_score, median(credit_score) AS median_score
FROM {scores_of_history}
GROUP BY ALL
