-- Everything that the earlier run knew of each wallet.
WITH history AS (SELECT * FROM {clean_transactions} WHERE received_at < TIMESTAMP '2024-07-01')
SELECT * FROM {scores_of_history}
