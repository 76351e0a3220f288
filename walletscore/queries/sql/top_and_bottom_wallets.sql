WITH scores AS (SELECT wallet, credit_score, risk_category FROM {rule_scores})
SELECT 'top' AS side, row_number() OVER (ORDER BY credit_score DESC, wallet) AS position, * FROM scores
QUALIFY position <= 5
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY credit_score, wallet) AS position, * FROM scores
QUALIFY position <= 5
