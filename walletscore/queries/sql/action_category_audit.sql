SELECT action, action_category, count(*) AS transactions, count(DISTINCT wallet) AS wallets,
       len([words FOR words IN ['deposit|supply|lend', 'borrow', 'repay', 'withdraw|redeem',
                                'liquidate|liquidation', 'flash'] IF regexp_matches(action, words)])
           AS matching_categories
FROM {clean_transactions}
GROUP BY action, action_category
