WITH cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
)
SELECT a.customer_id, date_trunc('hour', c.created_at) AS hour_start, count(*) AS transaction_count
FROM cur c JOIN accounts a ON a.account_id = c.from_account_id
WHERE c.status = 'completed'
GROUP BY 1, 2
HAVING count(*) > 10
