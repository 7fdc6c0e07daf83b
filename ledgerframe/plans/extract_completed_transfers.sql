WITH cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
)
SELECT transaction_id, from_account_id, to_account_id, amount_kzt, created_at
FROM cur WHERE type = 'transfer' AND status = 'completed'
