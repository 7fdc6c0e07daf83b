WITH checked AS (
  SELECT l.*,
         CASE WHEN amount <= 0 THEN 'amount_not_positive'
              WHEN type IS NULL OR type NOT IN ('transfer', 'deposit', 'withdrawal') THEN 'bad_type'
              WHEN status IS NULL OR status NOT IN ('pending', 'completed', 'failed', 'reversed') THEN 'bad_status'
              WHEN from_account_id IS NOT NULL AND from_account_id NOT IN (SELECT account_id FROM accounts)
                THEN 'unknown_from'
              WHEN to_account_id IS NOT NULL AND to_account_id NOT IN (SELECT account_id FROM accounts)
                THEN 'unknown_to'
         END AS rule
  FROM ledger l
)
SELECT transaction_id, from_account_id, to_account_id, amount, currency, exchange_rate, amount_kzt, type, status,
       created_at, completed_at, description, recorded_at
FROM checked WHERE rule IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
