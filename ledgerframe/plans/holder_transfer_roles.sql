WITH cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE status = 'completed'),
s AS (SELECT DISTINCT a.customer_id FROM done d JOIN accounts a ON a.account_id = d.from_account_id),
r AS (SELECT DISTINCT a.customer_id FROM done d JOIN accounts a ON a.account_id = d.to_account_id)
SELECT h.customer_id,
       CASE WHEN s.customer_id IS NOT NULL AND r.customer_id IS NOT NULL THEN 'both'
            WHEN s.customer_id IS NOT NULL THEN 'sender_only' ELSE 'receiver_only' END AS role
FROM holders h LEFT JOIN s USING (customer_id) LEFT JOIN r USING (customer_id)
WHERE s.customer_id IS NOT NULL OR r.customer_id IS NOT NULL
