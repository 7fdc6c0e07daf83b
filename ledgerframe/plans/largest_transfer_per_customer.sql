WITH cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
)
SELECT a.customer_id, c.transaction_id, c.amount_kzt, c.created_at
FROM cur c JOIN accounts a ON a.account_id = c.from_account_id
WHERE c.status = 'completed'
QUALIFY row_number() OVER (PARTITION BY a.customer_id ORDER BY c.amount_kzt DESC, c.transaction_id ASC) = 1
