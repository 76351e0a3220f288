WITH quotes AS {usable_quotes},
balances AS (
    SELECT wallet, token, kind NOT IN ('deposit', 'withdraw') AS is_debt,
           list_reduce(list(change ORDER BY ts, change DESC), lambda held, step: greatest(held + step, 0), 0::DOUBLE)
               AS balance
    FROM (SELECT *, if(kind IN ('deposit', 'borrow'), amount, -amount) AS change FROM {credit_ledger})
    WHERE status = 'booked' AND kind <> 'flashloan'
    GROUP BY wallet, token, is_debt
),
scenarios AS (SELECT DISTINCT (quoted_at AT TIME ZONE 'UTC')::DATE AS scenario_date FROM token_prices),
today AS (
    SELECT token, arg_max(price, quoted_at) AS price FROM quotes WHERE quoted_at <= '2025-01-01' GROUP BY token
),
shocked AS (
    SELECT scenario_date, grid.token, grid.price * coalesce(late.price / early.price, 1) AS price
    FROM (
        SELECT *, scenario_date::TIMESTAMP AS ends, (scenario_date - 7)::TIMESTAMP AS begins FROM scenarios, today
    ) grid
    ASOF LEFT JOIN quotes late ON grid.token = late.token AND ends >= late.quoted_at
    ASOF LEFT JOIN quotes early ON grid.token = early.token AND begins >= early.quoted_at
),
valued AS (
    SELECT scenario_date, wallet,
           sum(if(is_debt, 0, balance * price)) AS collateral, sum(if(is_debt, balance * price, 0)) AS debt
    FROM balances JOIN shocked USING (token)
    GROUP BY scenario_date, wallet
)
SELECT scenario_date, tier, coalesce(sum(collateral), 0) AS collateral_value, coalesce(sum(debt), 0) AS debt_value,
       count(*) FILTER (debt - collateral > 0.001) AS underwater_wallets,
       coalesce(sum(debt - collateral) FILTER (debt - collateral > 0.001), 0) AS shortfall
FROM (SELECT * FROM scenarios, {lending_tiers}) LEFT JOIN valued USING (scenario_date, wallet)
GROUP BY scenario_date, tier
