-- Whether each feature of `history` is fit for training, and its quartiles.
SELECT feature, feature NOT IN ('first_transaction', 'last_transaction') AS is_numeric,
       count(*) AS total_wallets, count(value) AS present_wallets, count(*) FILTER (isinf(value)) AS infinite_wallets,
       is_numeric AND infinite_wallets = 0 AND 2 * present_wallets > total_wallets AS selected,
       quantile_cont(coalesce(value, 0), 0.25) AS q25,
       quantile_cont(coalesce(value, 0), 0.5) AS median,
       quantile_cont(coalesce(value, 0), 0.75) AS q75,
       CASE WHEN q75 - q25 < 1e-12 THEN 1 ELSE q75 - q25 END AS scale
FROM {feature_values}
GROUP BY feature
