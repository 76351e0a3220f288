WITH marked AS (
    SELECT *, min(ts) FILTER (action_category = 'liquidation') OVER (PARTITION BY wallet) AS first_liquidation
    FROM {clean_transactions}
),
just_before AS (
    WITH history AS (SELECT * FROM marked WHERE ts < first_liquidation)
    SELECT wallet, credit_score AS score_before FROM {scores_of_history}
),
just_after AS (
    WITH history AS (SELECT * FROM marked WHERE ts <= first_liquidation)
    SELECT wallet, last_transaction AS first_liquidation, credit_score AS score_after FROM {scores_of_history}
)
SELECT wallet, first_liquidation, score_before, score_after, credit_score AS score_now,
       score_after - score_before AS score_change, credit_score >= score_before AS recovered
FROM just_after JOIN {rule_scores} USING (wallet) LEFT JOIN just_before USING (wallet)
