WITH history AS {clean_transactions}
SELECT * FROM {features_of_history}
