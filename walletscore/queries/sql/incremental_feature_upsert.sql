SELECT *
FROM {wallet_features}
JOIN (
    SELECT wallet,
           CASE WHEN max(received_at) < '2024-10-01' THEN 1 WHEN max(received_at) < '2024-11-01' THEN 2
                WHEN max(received_at) < '2024-12-01' THEN 3 ELSE 4 END AS last_delivery
    FROM {clean_transactions}
    GROUP BY wallet
) USING (wallet)
