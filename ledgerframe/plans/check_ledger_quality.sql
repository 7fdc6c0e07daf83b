WITH rules AS (
  SELECT 'amount_not_positive' AS rule, transaction_id FROM ledger WHERE amount <= 0
  UNION SELECT 'bad_type', transaction_id FROM ledger WHERE type IS NULL OR type NOT IN ('transfer', 'deposit', 'withdrawal')
  UNION SELECT 'bad_status', transaction_id FROM ledger
        WHERE status IS NULL OR status NOT IN ('pending', 'completed', 'failed', 'reversed')
  UNION SELECT 'unknown_from', transaction_id FROM ledger
        WHERE from_account_id IS NOT NULL AND from_account_id NOT IN (SELECT account_id FROM accounts)
  UNION SELECT 'unknown_to', transaction_id FROM ledger
        WHERE to_account_id IS NOT NULL AND to_account_id NOT IN (SELECT account_id FROM accounts)
  UNION SELECT 'conflicting_versions', transaction_id FROM (
          SELECT DISTINCT transaction_id, from_account_id, to_account_id, amount, currency, exchange_rate, amount_kzt,
                 type, created_at, description FROM ledger) GROUP BY transaction_id HAVING count(*) > 1
)
SELECT DISTINCT rule, transaction_id FROM rules
