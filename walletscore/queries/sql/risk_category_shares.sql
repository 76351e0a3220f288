SELECT risk_category, count(*) AS wallets, 100 * count(*) / sum(count(*)) OVER () AS percentage,
       min(credit_score) AS min_score, max(credit_score) AS max_score
FROM {rule_scores}
GROUP BY risk_category
