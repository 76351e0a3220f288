-- The rows of `typed` with their calendar fields and action category.
SELECT *, ts::DATE AS date, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS day_of_week,
       CASE WHEN regexp_matches(action, 'deposit|supply|lend') THEN 'deposit'
            WHEN regexp_matches(action, 'borrow') THEN 'borrow'
            WHEN regexp_matches(action, 'repay') THEN 'repay'
            WHEN regexp_matches(action, 'withdraw|redeem') THEN 'withdraw'
            WHEN regexp_matches(action, 'liquidate|liquidation') THEN 'liquidation'
            WHEN regexp_matches(action, 'flash') THEN 'flashloan'
            ELSE 'other' END AS action_category
FROM typed
