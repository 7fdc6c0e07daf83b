WITH cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
), outflow AS (
  SELECT a.customer_id, sum(c.amount_kzt) AS outflow_kzt
  FROM cur c JOIN accounts a ON a.account_id = c.from_account_id
  WHERE c.status = 'completed' AND CAST(c.created_at AS DATE) = DATE '2026-03-15'
  GROUP BY 1
)
SELECT h.customer_id, coalesce(o.outflow_kzt, 0) AS outflow_kzt, h.daily_limit_kzt,
       CASE WHEN h.daily_limit_kzt <> 0 THEN round(coalesce(o.outflow_kzt, 0) * 100 / h.daily_limit_kzt, 2) END
         AS usage_percent
FROM holders h LEFT JOIN outflow o USING (customer_id)
