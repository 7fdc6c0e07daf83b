WITH cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE status = 'completed' AND from_account_id IS NOT NULL)
SELECT t1.transaction_id, t2.transaction_id AS next_transaction_id, t1.from_account_id, t1.created_at
FROM done t1 JOIN done t2
  ON t1.from_account_id = t2.from_account_id
 AND t1.transaction_id < t2.transaction_id
 AND t2.created_at > t1.created_at
 AND t2.created_at < t1.created_at + INTERVAL 60 SECOND
