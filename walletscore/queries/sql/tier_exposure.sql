SELECT tier,
       coalesce(nullif(lower(regexp_replace(token, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), ''), 'unknown')
           AS token,
       count(DISTINCT wallet) AS wallets, count(DISTINCT wallet) FILTER (action_category = 'borrow') AS borrowers,
       coalesce(nullif(sum(amount) FILTER (action_category = 'deposit'), 'NaN'), 0) AS deposited,
       coalesce(nullif(sum(amount) FILTER (action_category = 'borrow'), 'NaN'), 0) AS borrowed,
       coalesce(nullif(sum(amount) FILTER (action_category = 'repay'), 'NaN'), 0) AS repaid,
       coalesce(nullif(sum(amount) FILTER (action_category = 'liquidation'), 'NaN'), 0) AS liquidated
FROM {clean_transactions} JOIN {lending_tiers} USING (wallet)
GROUP BY 1, 2
