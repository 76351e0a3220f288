WITH gaps AS (SELECT wallet, median(gap_hours) AS median_gap_hours FROM {transaction_gaps} GROUP BY wallet),
favourites AS (
    SELECT wallet, amount AS top_amount, count(*) AS uses
    FROM {clean_transactions}
    GROUP BY wallet, amount
    QUALIFY row_number() OVER (PARTITION BY wallet ORDER BY uses DESC, amount) = 1
)
SELECT wallet, total_transactions, transaction_regularity, amount_variance, median_gap_hours, top_amount,
       uses / total_transactions AS top_amount_share
FROM {wallet_features} JOIN gaps USING (wallet) JOIN favourites USING (wallet)
WHERE transaction_regularity > 0.9
