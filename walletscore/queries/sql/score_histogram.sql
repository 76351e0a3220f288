SELECT low || '-' || (low + 100) AS score_range,
       ['Critical', 'Very High', 'Very High', 'High', 'High', 'Medium', 'Medium-Low', 'Low', 'Very Low',
        'Excellent'][low // 100 + 1] AS risk_level,
       count(wallet) AS wallets,
       100 * count(wallet) / nullif(sum(count(wallet)) OVER (), 0) AS percentage
FROM range(0, 1000, 100) AS ranges (low)
LEFT JOIN {rule_scores} ON least(credit_score, 999) BETWEEN low AND low + 99
GROUP BY low
