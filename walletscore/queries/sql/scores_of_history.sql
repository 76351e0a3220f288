-- The features, label, rule-based score and lending tier of each wallet in `history`.
SELECT *,
       round_even(raw_score, 0)::BIGINT AS credit_score,
       CASE WHEN raw_score >= 800 THEN 'Low Risk' WHEN raw_score >= 600 THEN 'Medium Risk'
            WHEN raw_score >= 400 THEN 'High Risk' ELSE 'Very High Risk' END AS risk_category,
       CASE WHEN credit_score >= 700 THEN 'Premium' WHEN credit_score >= 500 THEN 'Standard'
            WHEN credit_score >= 300 THEN 'Caution' ELSE 'High Risk' END AS tier
FROM (
    SELECT *,
           0.3 * position_health_score AS health_term,
           0.2 * least(repay_to_borrow_ratio, 2) AS repay_term,
           0.1 * least(account_age_days / 365, 2) AS age_term,
           0.1 * least(action_diversity / 5, 1) AS diversity_term,
           0.4 * liquidation_rate AS liquidation_penalty,
           0.2 * bot_like_score + CASE WHEN transaction_regularity > 0.9 THEN 0.1 ELSE 0 END AS bot_penalty,
           round(least(greatest(
               health_term + repay_term + age_term + diversity_term - liquidation_penalty - bot_penalty, 0), 1), 9)
               AS label,
           round(1000 * label, 6) AS raw_score
    FROM {features_of_history}
)
