WITH cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE status = 'completed')
SELECT a.account_id,
       (SELECT count(*) FROM done d WHERE d.from_account_id = a.account_id) AS debit_count,
       coalesce((SELECT sum(amount_kzt) FROM done d WHERE d.from_account_id = a.account_id), 0) AS debit_kzt,
       (SELECT count(*) FROM done d WHERE d.to_account_id = a.account_id) AS credit_count,
       coalesce((SELECT sum(amount_kzt) FROM done d WHERE d.to_account_id = a.account_id), 0) AS credit_kzt
FROM accounts a
