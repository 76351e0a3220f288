WITH main AS (SELECT wallet, credit_score AS main_score FROM {rule_scores}),
history AS {both_feeds},
reach AS (
    SELECT wallet, count(*) - count(network) AS main_transactions, count(network) AS chain_transactions,
           count(DISTINCT network) AS networks
    FROM history
    GROUP BY wallet
)
SELECT wallet, credit_score, risk_category, main_score, main_transactions, chain_transactions, networks
FROM {scores_of_history} JOIN reach USING (wallet) LEFT JOIN main USING (wallet)
