WITH deliveries AS (
    SELECT * EXCLUDE (received_at), min(received_at) AS received_at FROM lending_txns GROUP BY ALL
)
SELECT * EXCLUDE (received_at) FROM (WITH lending_txns AS (SELECT * FROM deliveries) SELECT * FROM {clean_transactions})
