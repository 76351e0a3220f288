SELECT 'summary' AS section, unnest(['total_wallets', 'mean_score', 'median_score', 'std_score']) AS name,
       unnest([count(*), avg(credit_score), median(credit_score), stddev_samp(credit_score)]) AS value
FROM {rule_scores}
UNION ALL
SELECT 'score_ranges', score_range, wallets FROM {score_histogram}
UNION ALL
SELECT 'risk_categories', risk_category, wallets FROM {risk_category_shares}
