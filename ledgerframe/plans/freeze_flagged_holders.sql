WITH cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE status = 'completed'),
flagged AS (
  SELECT a.customer_id FROM done d JOIN accounts a ON a.account_id = d.from_account_id WHERE d.amount_kzt > 5000000
  UNION
  SELECT a.customer_id FROM done d JOIN accounts a ON a.account_id = d.from_account_id
  GROUP BY a.customer_id, date_trunc('hour', d.created_at) HAVING count(*) > 10
)
SELECT h.customer_id, h.status AS status_before,
       CASE WHEN f.customer_id IS NOT NULL AND lower(trim(h.status)) = 'active' THEN 'frozen' ELSE h.status END AS status_after,
       coalesce(f.customer_id IS NOT NULL AND lower(trim(h.status)) = 'active', false) AS changed
FROM holders h LEFT JOIN (SELECT DISTINCT customer_id FROM flagged) f USING (customer_id)
