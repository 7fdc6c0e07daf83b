WITH cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
), outflow AS (
  SELECT a.customer_id, CAST(c.created_at AS DATE) AS day, sum(c.amount_kzt) AS outflow_kzt
  FROM cur c JOIN accounts a ON a.account_id = c.from_account_id
  WHERE c.status = 'completed'
  GROUP BY 1, 2
)
SELECT o.customer_id, o.day, o.outflow_kzt, h.daily_limit_kzt,
       CASE WHEN h.daily_limit_kzt <> 0 THEN round(o.outflow_kzt * 100 / h.daily_limit_kzt, 2) END AS usage_percent
FROM outflow o JOIN holders h ON h.customer_id = o.customer_id
WHERE h.daily_limit_kzt IS NOT NULL AND o.outflow_kzt > h.daily_limit_kzt
