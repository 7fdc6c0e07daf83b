WITH cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE status = 'completed'),
outs AS (
  SELECT a.customer_id, count(*) AS out_count, sum(d.amount_kzt) AS out_kzt,
         count(*) FILTER (WHERE d.amount_kzt > 5000000) AS large_out_count, max(d.created_at) AS last_out
  FROM done d JOIN accounts a ON a.account_id = d.from_account_id GROUP BY 1
), ins AS (
  SELECT a.customer_id, count(*) AS in_count, sum(d.amount_kzt) AS in_kzt, max(d.created_at) AS last_in
  FROM done d JOIN accounts a ON a.account_id = d.to_account_id GROUP BY 1
), accs AS (
  SELECT customer_id, count(*) AS account_count, count(*) FILTER (WHERE is_active) AS active_account_count
  FROM accounts GROUP BY 1
)
SELECT h.customer_id,
       coalesce(accs.account_count, 0) AS account_count,
       coalesce(accs.active_account_count, 0) AS active_account_count,
       coalesce(outs.out_count, 0) AS out_count, coalesce(outs.out_kzt, 0) AS out_kzt,
       coalesce(ins.in_count, 0) AS in_count, coalesce(ins.in_kzt, 0) AS in_kzt,
       coalesce(outs.large_out_count, 0) AS large_out_count,
       greatest(outs.last_out, ins.last_in) AS last_activity_at
FROM holders h
LEFT JOIN accs ON accs.customer_id = h.customer_id
LEFT JOIN outs ON outs.customer_id = h.customer_id
LEFT JOIN ins ON ins.customer_id = h.customer_id
