WITH cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
)
SELECT transaction_id, created_at, amount_kzt, from_account_id, to_account_id
FROM cur WHERE status = 'completed' AND amount_kzt > 5000000.00
