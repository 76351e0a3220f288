-- Each wallet scored afresh on its rows up to the end of each of its active months.
WITH clean AS {clean_transactions},
months AS (SELECT DISTINCT wallet, date_trunc('month', ts)::DATE AS month FROM clean),
history AS (
    SELECT struct_pack(address := clean.wallet, month) AS wallet, ts, amount, action_category
    FROM clean JOIN months ON clean.wallet = months.wallet AND ts < month + INTERVAL 1 MONTH
)
SELECT * REPLACE (scored.wallet.address AS wallet), scored.wallet.month AS month FROM {scores_of_history} AS scored
