WITH cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE status = 'completed')
SELECT 'large' AS activity_type, transaction_id, created_at, amount_kzt,
       'large transaction (>5m KZT)' AS reason, from_account_id, to_account_id
FROM done WHERE amount_kzt > 5000000
UNION ALL
SELECT 'frequent', NULL, date_trunc('hour', d.created_at), NULL, 'high frequency (>10/hour)', NULL, NULL
FROM done d JOIN accounts a ON a.account_id = d.from_account_id
GROUP BY a.customer_id, date_trunc('hour', d.created_at) HAVING count(*) > 10
UNION ALL
SELECT 'rapid', t1.transaction_id, t1.created_at, NULL, 'rapid sequential transfer (<1 min)', t1.from_account_id, NULL
FROM done t1 JOIN done t2 ON t1.from_account_id = t2.from_account_id AND t1.transaction_id < t2.transaction_id
 AND t2.created_at > t1.created_at AND t2.created_at < t1.created_at + INTERVAL 60 SECOND
